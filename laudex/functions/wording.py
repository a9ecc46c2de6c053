"""What the wording of a Portuguese report affirms: denials, and the clauses about single lesions.

A denial starts at a cue ("sem", "nega", "ausência de", "não há") and reaches over everything that is listed
after it, up to the end of the sentence or a word that affirms again ("mas", "exceto", "observa-se", ", com").

A sentence about several lesions is cut before each lesion's noun, so that every lesion keeps the side, place
and size next to it. What stands before the first noun ("Mama direita: ...") holds for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLAGS = "(?iuUs)"
_CUE = (
    r"\b(?:sem|nega(?:ndo)?|nenhum[ao]?|aus[êe]ncia de|negativ[oa]s? para"
    r"|n[ãa]o (?:h[áa]|apresenta|refere|(?:se |foram |foi )?(?:observ|not|evidenci|identific|caracteriz|visualiz)\w*))\b"
)
_AFFIRMS = (
    r"[.;\n]|\b(?:mas|por[ée]m|contudo|entretanto|exceto|salvo|apresenta|refere|relata|queixa-se|observ\w+-se|not\w+-se|presen[çc]a de)\b|,\s*com\b"
)
DENIED = rf"{_FLAGS}{_CUE}(?:(?!{_AFFIRMS}).)*+"
#: Breasts so dense that they could hide masses have no mass for that.
SUPPOSED = rf"{_FLAGS}\bpodem?(?: \w+)? (?:obscurecer|ocultar)[^.;\n]*"

_COUNT = r"(?:\b(?:dois|duas|tr[êe]s|quatro)\s+)?"
_NOUN = rf"{_COUNT}\b(?:n[óo]dulos?|massas?|(?:micro)?calcifica[çc]\w+|assimetrias?|distor[çc]\w+|retra[çc]\w+|espessamentos?|linfonodos?|linfonodomegalias?|adenopatias?)\b"
STEMS = "(?iu)n[óo]dul|massa|calcifica|assimetri|distor|retra|espessa|linfonod|adenopat"
_SIDE = r"(?:direit|esquerd)[ao]s?\b"
_LEAD = rf"{_FLAGS}^(.*?)(?={_NOUN})"
_CLAUSE = rf"{_FLAGS}({_NOUN}(?:(?!{_NOUN}).)*+)"
# "... na mama direita e de 8 mm na mama esquerda" speaks of a second lesion of the same kind.
_OTHER_SIDE = rf"{_FLAGS}(?<=direit[ao]|esquerd[ao])\s*,?\s+e\s+(?=[^;]*\b{_SIDE})"
_BOTH = rf"{_FLAGS}\bbilatera(?:l|is)\b|\bambas as mamas\b"
_NORMAL = rf"{_FLAGS}\b(?:habitua(?:l|is)|norma(?:l|is)|preservad[ao]s?)\b"

RIGHT, LEFT = "direita", "esquerda"
KINDS = (
    (r"n[óo]dul|massa", "massa"),
    (r"calcifica", "calcificacoes"),
    (r"assimetri", "assimetrias"),
    (r"distor[çc]", "distorcoes_arquiteturais"),
    (r".", "alteracoes_associadas"),
)
_ACCENTS = {"́": "áéíóúÁÉÍÓÚ", "̂": "âêôÂÊÔ", "̃": "ãõÃÕ", "̀": "àÀ", "̧": "çÇ"}
_PLAIN = str.maketrans("áéíóúÁÉÍÓÚâêôÂÊÔãõÃÕàÀçÇ", "aeiouAEIOUaeoAEOaoAOaAcC")


def composed(text: Column) -> Column:
    """Letters with accents of their own as single characters, so that patterns find them."""
    whole = text
    for mark, letters in _ACCENTS.items():
        for letter in letters:
            whole = F.replace(whole, F.lit(letter.translate(_PLAIN) + mark), F.lit(letter))
    return F.when(text.rlike("[\\x{0300}-\\x{0327}]"), whole).otherwise(text)


def affirmed(text: Column) -> Column:
    """The text without what it denies or only supposes."""
    return F.regexp_replace(F.regexp_replace(text, DENIED, " "), SUPPOSED, " ")


def _side(text: Column) -> Column:
    """The one side that a text names; null if it names none or both."""
    right, left = text.rlike(rf"{_FLAGS}\bdireit[ao]s?\b"), text.rlike(rf"{_FLAGS}\besquerd[ao]s?\b")
    return F.when(right & ~left, RIGHT).when(left & ~right, LEFT)


def _kind(clause: Column) -> Column:
    noun = F.regexp_extract(clause, f"{_FLAGS}^({_NOUN})", 1)
    kind = F.lit(None).cast("string")
    for pattern, name in reversed(KINDS):
        kind = F.when(noun.rlike(_FLAGS + pattern), name).otherwise(kind)
    return kind


def lesions(sentences: Column) -> Column:
    """The lesions that sentences affirm, in order: an array of ``texto``, ``tipo`` and ``lado``.

    "Dois nódulos" are two lesions, and so is one on both sides. Lymph nodes and skin called normal are none.
    """
    # Most sentences name no lesion at all; this tells quickly.
    some = F.filter(sentences, lambda s: s.rlike(STEMS))
    cut = F.transform(F.transform(some, affirmed), lambda s: F.struct(
        _side(s).alias("shared"), F.regexp_extract(s, _LEAD, 1).alias("lead"), F.regexp_extract_all(s, F.lit(_CLAUSE), 1).alias("clauses")
    ))

    def parts(sentence: Column) -> Column:
        return F.flatten(F.transform(sentence["clauses"], lambda c: F.transform(F.split(c, _OTHER_SIDE), lambda p: F.struct(
            F.when(_side(p).isNull(), F.concat(sentence["lead"], p)).otherwise(p).alias("texto"),
            _kind(c).alias("tipo"),
            F.coalesce(_side(p), _side(sentence["lead"]), sentence["shared"]).alias("lado"),
            F.when(c.rlike(rf"{_FLAGS}^d(?:ois|uas)\b"), 2).when(c.rlike(rf"{_FLAGS}^tr[êe]s\b"), 3).when(c.rlike(rf"{_FLAGS}^quatro\b"), 4).otherwise(1).alias("n"),
        ))))

    found = F.filter(F.flatten(F.transform(cut, parts)), lambda k: ~((k["tipo"] == "alteracoes_associadas") & k["texto"].rlike(_NORMAL)))

    def each(k: Column) -> Column:
        both = k["texto"].rlike(_BOTH) & k["lado"].isNull()
        sides = F.when(both, F.array(F.lit(RIGHT), F.lit(LEFT))).otherwise(F.array_repeat(k["lado"], k["n"]))
        return F.transform(sides, lambda side: F.struct(F.trim(k["texto"]).alias("texto"), k["tipo"].alias("tipo"), side.alias("lado")))

    return F.flatten(F.transform(found, each))
