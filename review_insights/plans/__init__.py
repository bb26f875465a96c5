"""Multi-stage plans: the full refresh that loads, summarizes, enriches, joins and drafts."""
