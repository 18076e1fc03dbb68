"""The bundled lexicon of e-cigarette terms."""

from __future__ import annotations

from notesieve.lexicon import Lexicon

# (regex, category) pairs for e-cigarette terms. Misspellings are deliberate: they occur in notes.
E_CIGARETTE_RULES = (
    (
        r"(\b|_+)(electronic|electric|digital|digi|e)( +|-)?(cigg?arett?es?|cigerettes?|cigrettes?|cigg?s?|juice|liquid)",
        "ecig_nouns",
    ),
    (r"\b(electronic|electric|e)( +|-)?(hookahs?|huka)", "ecig_nouns"),
    (r"\b(vape?|hookah|e)( +|-)?pens?\b", "ecig_nouns"),
    (
        r"\b(electronic|electric|e)?(water)?( +|-)?vap(ourizer|ouiser|orizer|oriser|ing|our|or|ed|es|er|e)\b",
        "ecig_nouns",
    ),
    (r"\bvapou?ri(s|z)(ing|ed) *(cigg?arett?es?|cigg?s?)", "ecig_nouns"),
    (r"\bvapou?ri(s|z)(ing|ed) *tobacco", "ecig_nouns"),
    (r"\bvapou?ri(s|z)(ing|ed) *nicotene", "ecig_nouns"),
    (r"\bvapou?ri(s|z)(ing|ed) *device", "ecig_nouns"),
    (r"cigalike", "ecig_nouns"),
    (r"\bjuul(ing)?\b", "ecig_verb"),
    (r"\bsuorin", "brand_names"),
    (r"kanger", "brand_names"),
    (r"joytech", "brand_names"),
    (r"vapou?r *4 *life", "brand_names"),
    (r"\bnjoy\b", "brand_names"),
    (r"greensmoke", "brand_names"),
    (r"\bblu *vapor *cigaretts", "brand_names"),
    (r"(green) *e-?smoke", "brand_names"),
    (r"\b(electronic|electric|e)( +|-)?smok(ed|es|ing|er|e)?", "ecig_nouns"),
    (r"(inhaled|vaporized)( +|-)?(nicotene|tobacco)", "ecig_nouns"),
    (r"cloud( |-)?chasing", "ecig_nouns"),
    (r"\bmarkten\b", "brand_names"),
    (r"\bvuse\b", "brand_names"),
    (r"\bblu *vapor", "brand_names"),
    (r"\bvapper\b", "ecig_nouns"),
)


def e_cigarette_lexicon() -> Lexicon:
    """Build the lexicon of e-cigarette nouns, verbs and brand names, with rule ids starting at 1."""
    return Lexicon(
        (rule_id, *rule) for rule_id, rule in enumerate(E_CIGARETTE_RULES, start=1)
    )
