"""Text generation from a prompt column with a named model, run in batches on the executors.

A model is anything that maps a list of prompts to a list of answers of the same length. Models
are looked up by name in a registry of factories; each Python worker builds its model once per
task and sends it bounded batches of prompts over Arrow, so no prompt or answer passes through the
Spark driver.

Failures are isolated per row: a prompt whose request fails gets a null answer and an error
message while the other rows keep theirs, and nothing is retried, so each prompt costs exactly
one request. Prompts are sent one per request by default (``batch_size=1``); a model that accepts
larger batches can fail single prompts by returning an exception in their place. An unknown model
name makes every row fail. A null prompt gives a null answer and no model call.

The built-in ``outreach-template`` model is a deterministic stand-in for a language model: it
writes the outreach email from the customer id and count named in the prompt, so the stage can
run offline. Register a real model with :func:`register_model`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextModel = Callable[[Sequence[str]], Sequence[str]]
ModelFactory = Callable[[], TextModel]

GENERATION_RESULT = T.StructType(
    [T.StructField("response", T.StringType()), T.StructField("error", T.StringType())]
)

_PROMPT_FIELDS = re.compile(r"customer with ID (?P<cid>.*) who has left (?P<n>\d+) negative review", re.S)


class OutreachTemplateModel:
    """Writes a short, empathetic outreach email (well under 100 words) from an outreach prompt."""

    def __call__(self, prompts: Sequence[str]) -> list[str]:
        return [self._answer(p) for p in prompts]

    @staticmethod
    def _answer(prompt: str) -> str:
        match = _PROMPT_FIELDS.search(prompt)
        if match is None:
            return (
                "Hello,\n\nThank you for getting in touch. We are sorry for the trouble and would "
                "like to make it right. Please reply to this email and our team will help you "
                "personally.\n\nKind regards,\nCustomer Care"
            )
        count = int(match.group("n"))
        reviews = "review" if count == 1 else "reviews"
        return (
            f"Dear customer {match.group('cid')},\n\n"
            f"Thank you for sharing your experience with us. We saw your {count} recent {reviews} "
            "and we are truly sorry that we let you down. Your feedback matters to us, and we "
            "would like to put things right. Please reply to this email or call our support line, "
            "and a member of our team will personally look into each issue and find a solution "
            "that works for you.\n\nWith apologies and kind regards,\nCustomer Care"
        )


_REGISTRY: dict[str, ModelFactory] = {"outreach-template": OutreachTemplateModel}


def register_model(name: str, factory: ModelFactory) -> None:
    """Make a model available by name. ``factory`` must be picklable; it runs on the executors."""
    _REGISTRY[name] = factory


def available_models() -> list[str]:
    """Names of the registered models."""
    return sorted(_REGISTRY)


def _describe(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}".strip()
    return text if text else "generation failed"


def _run_batch(model: TextModel, prompts: list[str]) -> tuple[list[str | None], list[str | None]]:
    """One model call for ``prompts``. A model may return an exception in place of an answer to
    fail one prompt only; if the call itself fails, every prompt of the call fails with it.
    Nothing is retried, so each prompt costs exactly one request."""
    try:
        answers = list(model(prompts))
    except Exception as exc:
        return [None] * len(prompts), [_describe(exc)] * len(prompts)
    if len(answers) != len(prompts):
        message = f"model returned {len(answers)} answers for {len(prompts)} prompts"
        return [None] * len(prompts), [message] * len(prompts)
    responses: list[str | None] = []
    errors: list[str | None] = []
    for answer in answers:
        if isinstance(answer, str):
            responses.append(answer)
            errors.append(None)
        else:
            responses.append(None)
            errors.append(_describe(answer) if isinstance(answer, BaseException) else "model returned no text")
    return responses, errors


def _pickle_package_by_value() -> None:
    # Python workers then need no installed copy of this package: the UDF and the model classes
    # it uses travel with the task.
    import review_insights

    cloudpickle.register_pickle_by_value(review_insights)


class GenerationError(RuntimeError):
    """A generation failed where failures are not allowed (for example during enrichment)."""


def normalize_label(answer: str, allowed: Sequence[str]) -> str:
    """Map a model's free-text answer onto one of ``allowed`` (case and surrounding punctuation
    ignored); raise ``ValueError`` when it names none of them."""
    first = answer.strip().splitlines()[0] if answer.strip() else ""
    cleaned = first.strip().strip(".!\"'`*:; ").lower()
    for label in allowed:
        if cleaned == label.lower():
            return label
    raise ValueError(f"answer {first[:60]!r} is not one of {', '.join(allowed)}")


def generate(
    prompt: Column | str,
    model_name: str,
    batch_size: int = 1,
    registry: dict[str, ModelFactory] | None = None,
    *,
    allowed: Sequence[str] | None = None,
    strict: bool = False,
) -> Column:
    """A ``struct<response, error>`` column answering ``prompt`` with the named model.

    Exactly one field is non-null for a non-null prompt. With ``allowed``, answers are mapped onto
    that label set and any other answer is an error. With ``strict``, any error fails the task
    (and so the job) instead of being recorded. The column is nondeterministic so that Spark never
    evaluates it twice for one row (for instance once per struct field).
    """
    models = dict(_REGISTRY if registry is None else registry)
    size = max(1, int(batch_size))
    labels = tuple(allowed) if allowed is not None else None
    _pickle_package_by_value()

    @F.pandas_udf(GENERATION_RESULT)
    def _generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        factory = models.get(model_name)
        model: TextModel | None = None
        setup_error: str | None = None
        if factory is None:
            setup_error = f"unknown or unavailable model '{model_name}'; available: {', '.join(sorted(models))}"
        else:
            try:
                model = factory()
            except Exception as exc:
                setup_error = f"model '{model_name}' could not be loaded: {_describe(exc)}"
        for prompts in batches:
            responses: list[str | None] = [None] * len(prompts)
            errors: list[str | None] = [None] * len(prompts)
            todo = [i for i, p in enumerate(prompts) if p is not None and not pd.isna(p)]
            for start in range(0, len(todo), size):
                chunk = todo[start : start + size]
                if model is None:
                    for i in chunk:
                        errors[i] = setup_error
                    continue
                got, failed = _run_batch(model, [str(prompts.iloc[i]) for i in chunk])
                for i, r, e in zip(chunk, got, failed):
                    if r is not None and labels is not None:
                        try:
                            r = normalize_label(r, labels)
                        except ValueError as exc:
                            r, e = None, str(exc)
                    responses[i], errors[i] = r, e
            if strict:
                failures = [e for e in errors if e is not None]
                if failures:
                    raise GenerationError(f"{len(failures)} generation(s) failed with model '{model_name}'; first: {failures[0]}")
            yield pd.DataFrame({"response": responses, "error": errors})

    col = F.col(prompt) if isinstance(prompt, str) else prompt
    return _generate.asNondeterministic()(col)


def register_generation_functions(spark, name: str = "query_model", registry: dict[str, ModelFactory] | None = None) -> list[str]:
    """Register text generation for SQL.

    ``<name>(model, prompt)`` returns the answer as a string and fails the query if a generation
    fails; ``<name>_or_error(model, prompt)`` returns ``struct<response, error>`` and never fails.
    ``model`` must be the same for every row of a query (typically a literal).
    """
    models = dict(_REGISTRY if registry is None else registry)
    _pickle_package_by_value()

    def answer_all(model_names: pd.Series, prompts: pd.Series) -> pd.DataFrame:
        responses: list[str | None] = [None] * len(prompts)
        errors: list[str | None] = [None] * len(prompts)
        built: dict[str, TextModel | str] = {}
        for i in range(len(prompts)):
            prompt, model_name = prompts.iloc[i], model_names.iloc[i]
            if prompt is None or pd.isna(prompt) or model_name is None or pd.isna(model_name):
                continue
            if model_name not in built:
                factory = models.get(model_name)
                if factory is None:
                    built[model_name] = f"unknown or unavailable model '{model_name}'; available: {', '.join(sorted(models))}"
                else:
                    try:
                        built[model_name] = factory()
                    except Exception as exc:
                        built[model_name] = f"model '{model_name}' could not be loaded: {_describe(exc)}"
            model = built[model_name]
            if isinstance(model, str):
                errors[i] = model
                continue
            got, failed = _run_batch(model, [str(prompt)])
            responses[i], errors[i] = got[0], failed[0]
        return pd.DataFrame({"response": responses, "error": errors})

    @F.pandas_udf(GENERATION_RESULT)
    def with_errors(model_names: pd.Series, prompts: pd.Series) -> pd.DataFrame:
        return answer_all(model_names, prompts)

    @F.pandas_udf(T.StringType())
    def strict_answers(model_names: pd.Series, prompts: pd.Series) -> pd.Series:
        out = answer_all(model_names, prompts)
        failures = out["error"].dropna()
        if len(failures):
            raise GenerationError(f"{len(failures)} generation(s) failed; first: {failures.iloc[0]}")
        return out["response"]

    spark.udf.register(name, strict_answers.asNondeterministic())
    spark.udf.register(f"{name}_or_error", with_errors.asNondeterministic())
    return [name, f"{name}_or_error"]
