"""Default word lists for the rule-based text functions.

All entries are lower case, matched against whole tokens (runs of letters, digits and
apostrophes). English comes first, then German, Spanish and French, the languages the shop's
review form receives. The lists are parameters of the text functions; these are the defaults.
"""

# Words that make a clause sound satisfied.
POSITIVE_WORDS = (
    # English
    "good", "great", "excellent", "love", "loved", "loves", "lovely", "like", "liked", "enjoy",
    "enjoyed", "perfect", "perfectly", "flawless", "flawlessly", "sturdy", "solid", "well", "fast",
    "quick", "quickly", "prompt", "promptly", "early", "intact", "accurate", "helpful", "friendly",
    "kind", "polite", "courteous", "professional", "bargain", "affordable", "worth", "worthwhile",
    "recommend", "recommended", "happy", "satisfied", "delighted", "thrilled", "pleased",
    "impressed", "amazing", "awesome", "best", "better", "fantastic", "superb", "wonderful",
    "nice", "reliable", "smooth", "brilliant", "durable", "comfortable", "elegant", "beautiful",
    "gorgeous", "handy", "useful", "convenient", "works", "worked", "working", "praise", "thanks",
    "thank", "outstanding", "exceptional", "terrific", "favorite", "favourite",
    # German
    "gut", "gute", "guter", "gutes", "super", "zufrieden", "bestens", "schnell", "schnelle",
    "freundlich", "toll", "tolle", "prima", "klasse", "perfekt", "hervorragend", "ausgezeichnet", "gefällt", "liebe", "besser", "gerne",
    "empfehlen", "empfehlenswert", "stabil", "hochwertig", "begeistert", "funktioniert",
    "hilfsbereit",
    # Spanish
    "excelente", "recomiendo", "rápido", "rápida", "bien", "ayudó", "buen", "bueno", "buena",
    "enseguida", "perfecto", "perfecta", "contento", "contenta", "encanta", "fantástico",
    "maravilloso", "útil", "amable", "funciona", "satisfecho", "satisfecha", "gusta", "mejor", "estupendo", "genial",
    # French
    "solide", "ravi", "ravie", "rapide", "soigné", "réactif", "bon", "bonne", "parfait",
    "parfaite", "content", "contente", "recommande", "magnifique", "formidable", "utile",
    "aimable", "fonctionne", "satisfait", "satisfaite", "adore", "super", "plaît", "mieux", "génial", "géniale",
)

# Words that make a clause sound like a complaint.
NEGATIVE_WORDS = (
    # English
    "bad", "poor", "poorly", "terrible", "awful", "horrible", "worst", "worse", "hate", "hated",
    "hates", "dislike", "disliked", "broke", "broken", "breaks", "cracked", "defective", "defect",
    "damaged", "disappointed", "disappointing", "disappointment", "rude", "useless", "worthless",
    "unhelpful", "incompetent", "flimsy", "shoddy", "wobbly", "wobbles", "rattles", "overheats",
    "snapped", "died", "dead", "crushed", "scratched", "dented", "torn", "stained", "lost",
    "missing", "late", "delayed", "delay", "delays", "defects", "flaws", "overpriced", "expensive", "scam", "fraud", "junk",
    "trash", "garbage", "rubbish", "waste", "wasted", "failed", "fails", "failure", "faulty",
    "malfunction", "malfunctioned", "complaint", "complaints", "complain", "fuss", "problem",
    "problems", "trouble", "issue", "issues", "unhappy", "unacceptable", "refused", "ignored",
    "slow", "annoying", "annoyed", "frustrating", "frustrated", "uncomfortable", "unreliable",
    "ugly", "cheaply", "regret", "avoid", "nightmare", "disgusted", "angry", "rip", "ripped",
    "leaks", "leaked", "leaking", "wrong", "missed", "squeaks", "squeaky", "stinks", "jammed", "stuck", "tore", "burnt", "peeled", "peels", "faded", "misleading", "fake", "incomplete",
    # German
    "kaputt", "beschädigt", "teuer", "schlecht", "schlechte", "defekt", "enttäuscht",
    "enttäuschend", "mangelhaft", "unfreundlich", "nutzlos", "unbrauchbar", "verspätet",
    "ärgerlich", "schrott", "kratzer", "furchtbar", "schrecklich", "gebrochen", "zerbrochen", "verloren", "fehlt", "fehlen", "falsch", "müll", "betrug", "unverschämt", "wackelt", "stinkt",
    # Spanish
    "rompió", "roto", "rota", "tardó", "pésima", "pésimo", "caro", "cara", "malo", "mala",
    "defectuoso", "dañado", "decepcionado", "decepcionante", "inútil", "horrible", "terrible",
    "basura", "estafa", "grosero", "rota", "falta", "faltan", "perdido", "perdieron", "equivocado", "lento", "peor", "dañada", "decepción",
    # French
    "panne", "retard", "abîmé", "cher", "chère", "cassé", "cassée", "mauvais", "mauvaise", "déçu",
    "déçue", "décevant", "défectueux", "inutile", "nul", "nulle", "horrible", "arnaque", "impoli", "perdu", "manque", "manquait", "lent", "pire", "endommagé", "déception", "abîmée",
)

# Two-word phrases that carry sentiment although neither word does on its own.
POSITIVE_PHRASES = ("on time", "as promised", "as expected", "five stars", "a tiempo", "à l'heure", "rechtzeitig geliefert")
NEGATIVE_PHRASES = (
    "took weeks", "took months", "took forever", "too late", "too small", "too big", "too loud", "too short", "too heavy", "too long", "too much",
    "falls apart", "fell apart", "fallen apart", "came apart", "gave up", "hung up", "one star", "money back", "still waiting", "a joke", "let down",
    "zu spät", "zu klein", "zu groß", "zu laut", "zu kurz", "zu schwer", "geld zurück", "warte immer",
    "muy tarde", "demasiado pequeño", "demasiado grande", "demasiado tarde", "mi dinero", "sigo esperando",
    "trop tard", "trop petit", "trop grand", "trop lourd", "marche plus", "fonctionne plus", "mon argent", "attends toujours",
)

# Words that flip the polarity of a sentiment word up to three tokens after them.
NEGATORS = (
    "not", "no", "never", "without", "hardly", "barely", "cannot", "nothing", "nobody", "none", "stopped", "stops", "quit", "refuses",
    "don't", "doesn't", "didn't", "isn't", "aren't", "wasn't", "weren't", "won't", "wouldn't", "can't", "couldn't", "shouldn't", "haven't", "hasn't", "hadn't",
    "nicht", "nichts", "niemand", "kein", "keine", "keinen", "keiner", "ohne", "nie", "niemals", "nada", "nadie", "nunca", "sin", "ni", "pas", "sans", "jamais", "rien", "personne",
)

# Negators that can also follow the word they negate, up to two tokens later.
LATE_NEGATORS = ("nicht", "nie", "niemals", "pas", "jamais", "rien")

# Words after which praise is something missed: "could be better". With a negator they cancel out.
UNREAL_WORDS = ("could", "should", "expected", "hoped", "wish", "könnte", "könnten", "sollte", "hätte", "podría", "debería", "esperaba", "pourrait", "devrait", "aurait", "espérais")

# What a buyer takes for granted: no praise, but a complaint when negated.
EXPECTED_WORDS = (
    "work", "function", "arrive", "arrived", "came", "come", "received", "delivered", "fit", "fits", "charge", "charges", "connect", "connects", "start", "starts", "turn", "turns",
    "open", "close", "hold", "holds", "last", "lasts", "stick", "sticks", "answer", "answered", "answers", "reply", "replied", "respond", "responds", "responded", "help", "helped", "helps",
    "buy", "match", "matches", "updated", "again",
    "angekommen", "geliefert", "erhalten", "bekommen", "passt", "hält", "lädt", "geht", "antwortet", "geantwortet", "reagiert", "hilft", "geholfen", "kaufen",
    "llegó", "llegado", "recibí", "recibido", "sirve", "carga", "cabe", "responde", "responden", "contesta", "contestan", "contestó", "ayuda", "compraré", "compraría",
    "arrivé", "arrivée", "reçu", "marche", "tient", "charge", "répond", "répondent", "répondu", "aidé", "achèterai", "rachèterai",
)

# Keywords for review topics, keyed by a word that can appear in a topic label. A label's
# keywords are its own words plus the entries here for each of them, so the four standard topics
# and new label sets such as "delivery" or "value for money" share one rule.
TOPIC_KEYWORDS = {
    "quality": (
        "quality", "build", "built", "sturdy", "solid", "flimsy", "broke", "broken", "cracked",
        "defective", "died", "dead", "snapped", "plastic", "rattles", "overheats", "wobbles",
        "finish", "works", "worked", "working", "flawlessly", "made", "durable", "shoddy", "port",
        "material", "faulty", "design", "verarbeitet", "kaputt", "qualität", "rompió", "calidad",
        "panne", "solide", "qualité",
    ),
    "shipping": (
        "shipping", "shipped", "ship", "delivery", "delivered", "deliver", "courier", "parcel",
        "package", "box", "crushed", "arrived", "arrival", "tracking", "depot", "packed", "packaging",
        "lieferung", "geliefert", "paket", "envío", "llegó", "embalado", "livraison", "colis",
        "emballage", "arrivé",
    ),
    "delivery": (
        "shipping", "shipped", "delivery", "delivered", "courier", "parcel", "package", "arrived",
        "tracking", "lieferung", "geliefert", "envío", "llegó", "livraison", "arrivé",
    ),
    "service": (
        "service", "support", "agent", "hotline", "refund", "warranty", "helpful", "rude",
        "staff", "answered", "emails", "email", "helped", "team", "kundendienst", "soporte",
        "atención", "cliente", "client",
    ),
    "price": (
        "price", "prices", "cost", "costs", "cheaper", "expensive", "overpriced", "value",
        "money", "bargain", "cent", "paid", "rip", "preis", "teuer", "precio", "caro", "cher",
        "prix", "rapport",
    ),
    "value": ("price", "cost", "costs", "cheaper", "expensive", "overpriced", "value", "money", "bargain", "worth"),
    "money": ("price", "cost", "costs", "cheaper", "expensive", "overpriced", "value", "money", "bargain", "worth", "refund"),
    "refund": ("refund", "refunded", "reimbursed", "money", "return", "returned"),
}

# Label words too common to say anything about a text's topic.
LABEL_STOPWORDS = ("a", "an", "and", "for", "of", "the", "to", "in", "on", "with", "or")
