"""Rule-based readings of the report text, as column expressions (no model, no Python UDF).

The rules cover the wording the extraction instructions list; they fill fields offline and
cross-check a model's answers, without claiming a model's recall. Matching is case-insensitive
where stated (Java's ``(?iu)``), while accents must be written as in the phrase: a report in
decomposed Unicode form does not match an accented phrase.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudex.functions.jsonv import EDGE_SPACE_PATTERN

# BI-RADS categories 0-6 and their meanings, as the extraction instructions state them.
BIRADS_MEANINGS = (
    ("0", "Avaliação adicional necessária"),
    ("1", "Negativo (sem achados)"),
    ("2", "Achado benigno"),
    ("3", "Provavelmente benigno (<2% malignidade)"),
    ("4", "Suspeito (biópsia indicada)"),
    ("5", "Altamente sugestivo de malignidade"),
    ("6", "Malignidade comprovada histologicamente"),
)

# BI-RADS/BIRADS; then, optionally, ® and separators and the word "categoria"; then the digit.
# Mentions without a digit, as in the name of the classification, are passed over.
BIRADS_PATTERN = r"(?i)BI-?RADS®?[\s:\-]*(?:categoria\s*)?([0-6])"

# An explicit "ACR <letter>" not followed by another letter.
ACR_PATTERN = r"(?i)ACR\s*([A-D])(?!\p{L})"

# Density synonyms of the extraction instructions, tried in class order A to D.
DENSITY_PHRASES = (
    ("A", ("predominantemente gordurosa", "lipossubstituíd", "adipos")),
    ("B", ("fibroglandulares esparsas", "fibroglandular esparso")),
    ("C", ("heterogeneamente densa", "densidade heterogênea", "parcialmente dens")),
    ("D", ("extremamente dens", "padrão denso")),
)

# Headings that open the impression passage.
CONCLUSION_HEADINGS = ("IMPRESSÃO", "CONCLUSÃO")


def _escape(phrase: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in phrase)


def birads_from_text(text: Column) -> Column:
    """The digit of the first BI-RADS mention that states one; a letter after it is dropped."""
    digit = F.regexp_extract(text, BIRADS_PATTERN, 1)
    return F.when(digit != "", digit)


def birads_meaning(digit: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in BIRADS_MEANINGS for x in pair])
    return F.element_at(mapping, digit)


def density_from_text(text: Column) -> Column:
    """ACR letter, stated explicitly or by the listed synonyms; null when nothing matches."""
    stated = F.regexp_extract(text, ACR_PATTERN, 1)
    expr = F.when(stated != "", F.upper(stated))
    for letter, phrases in DENSITY_PHRASES:
        pattern = "(?iu)(?:" + "|".join(_escape(p) for p in phrases) + ")"
        expr = expr.when(text.rlike(pattern), F.lit(letter))
    return expr


def conclusion_from_text(text: Column) -> Column:
    """The impression passage: after the last heading line to the end, edges trimmed."""
    heads = "|".join(CONCLUSION_HEADINGS)
    pattern = r"(?isu)^.*(?:\A|\n)[ \t]*(?:" + heads + r"):?(.*)\z"
    tail = F.regexp_extract(text, pattern, 1)
    trimmed = F.regexp_replace(tail, EDGE_SPACE_PATTERN, "")
    has_heading = text.rlike(r"(?iu)(?:\A|\n)[ \t]*(?:" + heads + ")")
    return F.when(has_heading & (trimmed != ""), trimmed)
