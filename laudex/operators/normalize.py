"""Rule-based structuring of the report text, without a model.

Each operator takes the report table and returns one row per report row (or per finding),
keyed by ``CD_ATENDIMENTO`` and ``CD_ORDEM``. All rules are Spark column expressions:
regular expressions, ``when`` chains and higher-order array functions, evaluated inside the
scan's projection with no shuffle. Negated wording ("Ausência de nódulos", "Sem
calcificações") is dropped before findings are read, and wrapped lines are joined first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv, rules
from laudex.functions.rules import birads_from_text, birads_meaning, conclusion_from_text, density_from_text
from laudex.functions.wording import affirmed, composed, lesions
from laudex.sources.tables import ID_COL, ORDER_COL, TEXT_COL

KEY = (ID_COL, ORDER_COL)
DATE_COL = "DT_PROCEDIMENTO_REALIZADO"


HEADINGS = "INDICA[ÇC][ÃA]O|T[ÉE]CNICA|COMPARA[ÇC][ÃA]O|AN[ÁA]LISE|ACHADOS|IMPRESS[ÃA]O|CONCLUS[ÃA]O"


def _text() -> Column:
    return F.col(TEXT_COL)


def _first(pattern: str, text: Column, group: int = 1) -> Column:
    value = F.regexp_extract(text, pattern, group)
    return F.when(value != "", value)


def _number(text: Column) -> Column:
    return F.regexp_replace(text, ",", ".").try_cast("double")


def _choose(text: Column, options: tuple[tuple[str, str], ...]) -> Column:
    """The value of the first ``(pattern, value)`` whose pattern matches; null when none."""
    expr = None
    for pattern, value in options:
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def _all(text: Column, options: tuple[tuple[str, str], ...]) -> Column:
    """Every value whose pattern matches, in option order."""
    return F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(v)) for p, v in options]))


def section(text: Column, heading: str) -> Column:
    """The text after ``heading:`` up to the next heading line, or the end.

    A heading is in capitals, or one of the usual ones in any case ("Achados:").
    """
    start = r"(?su)(?:^|\n)[ \t]*(?:" + heading + r"[^\n:]*:?|(?i:" + heading + r")[ \t]*:)"
    pattern = start + r"(.*?)(?=\n[ \t]*(?:[A-ZÇÃÂÁÉÊÍÓÔÕÚ ]{4,}|(?i:" + HEADINGS + r")[ \t]*):|\z)"
    return _first(pattern, text)


# -- fixed readings ---------------------------------------------------------------------------

def map_birads(reports: DataFrame) -> DataFrame:
    """The stated BI-RADS category and its meaning."""
    digit = birads_from_text(_text())
    return reports.select(*KEY, digit.alias("birads_texto"), birads_meaning(digit).alias("significado"))


def map_density(reports: DataFrame) -> DataFrame:
    """The ACR breast-density letter, stated or by synonym."""
    return reports.select(*KEY, density_from_text(_text()).alias("acr_texto"))


def conclusion_text(reports: DataFrame) -> DataFrame:
    """The impression passage in the report's own words."""
    return reports.select(*KEY, conclusion_from_text(_text()).alias("conclusao"))


# -- technique, setting, prior exams, history -------------------------------------------------

LATERALITY = (
    (r"(?iu)unilateral\s+direit", "unilateral_direita"),
    (r"(?iu)unilateral\s+esquerd", "unilateral_esquerda"),
    (r"(?iu)bilateral", "bilateral"),
)
MODALITY = (
    (r"(?iu)tomoss[ií]ntese|mamografia 3D\b", "tomossintese"),
    (r"(?iu)\bFFDM\b|campo total", "mamografia_digital_FFDM"),
    (r"(?iu)\bCR\b|radiografia computadorizada|computed radiography", "mamografia_digital_CR"),
    (r"(?iu)filme|convencional|anal[oó]gic", "filme_ecran"),
    (r"(?iu)digital", "mamografia_digital_FFDM"),
)


def technique(text: Column) -> dict[str, Column]:
    """What a report text says of its technique; texts without such a section are read whole."""
    text = composed(text)
    tech = F.coalesce(section(text, "T[ÉE]CNICA"), text)
    return {
        "lateralidade": _choose(tech, LATERALITY),
        "tipo_mamografia": _choose(tech, MODALITY),
        "dose_radiacao_mGy": _number(_first(r"(?iu)(\d+(?:[.,]\d+)?)\s*mGy", text)),
    }


def map_technique(reports: DataFrame) -> DataFrame:
    """Exam laterality, mammography modality and radiation dose in mGy."""
    return reports.select(*KEY, *[value.alias(name) for name, value in technique(_text()).items()])


ORGANISED = r"(?iu)programa|rastreamento organizado|campanha"
SYMPTOMS = r"(?iu)\bsintom"
SCREENING = r"(?iu)rastreamento|assintom[áa]tica|rotina|check-?up"
OTHER_REASON = r"(?iu)controle|seguimento|p[óo]s-?operat|pr[ée]-?operat|cirurgia"
COMPLAINTS = (
    (r"(?iu)assintom[áa]tica|rastreamento", "paciente_assintomatica"),
    (r"(?iu)n[óo]dulo (?:mam[áa]rio|palp[áa]vel)|n[óo]dulo na mama", "nodulo_mama"),
    (r"(?iu)n[óo]dulo axilar|axila", "nodulo_axilar"),
    (r"(?iu)secre[çc][ãa]o|descarga papilar", "secrecao_papilar"),
    (r"(?iu)retra[çc][ãa]o|altera[çc][ãa]o (?:de pele|do mamilo)|pele", "alteracoes_pele_mamilo"),
    (r"(?iu)mastodinia|mastalgia|\bdor\b", "mastodinia"),
    (r"(?iu)inflama|hiperemia|calor local", "sintomas_inflamacao"),
)


def setting(text: Column) -> dict[str, Column]:
    """The exam setting and the complaints that a report text's indication affirms.

    A patient with a complaint is not free of symptoms, even if the exam is called screening. An organised
    programme stays one.
    """
    ind = affirmed(F.regexp_replace(section(composed(text), "INDICA[ÇC][ÃA]O"), r"\s+", " "))
    complaints = _all(ind, COMPLAINTS[1:])
    free = _all(ind, COMPLAINTS[:1])
    return {
        "tipo": F.when(ind.rlike(ORGANISED), "avaliacao_rastreamento_organizado")
        .when((F.size(complaints) > 0) | ind.rlike(SYMPTOMS), "mamografia_diagnostica_mulher_sintomatica")
        .when(ind.rlike(SCREENING), "mamografia_diagnostica_rastreamento_oportunistico_mulher_assintomatica")
        .when(ind.rlike(OTHER_REASON), "outro"),
        "questao_diagnostica": F.coalesce(F.when(F.size(complaints) > 0, complaints).otherwise(free), F.array().cast("array<string>")),
    }


def map_setting(reports: DataFrame) -> DataFrame:
    """Exam setting and the array of complaints, read from what the indication affirms."""
    return reports.select(*KEY, *[value.alias(name) for name, value in setting(_text()).items()])


MONTHS = ("janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro", "novembro", "dezembro")
SMALL_NUMBERS = {"um": 1, "uma": 1, "dois": 2, "duas": 2, "três": 3, "quatro": 4, "cinco": 5, "seis": 6}
EXAM_DATE_FORMATS = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy", "yyyy-MM-dd")


def prior_date(text: Column, exam: Column) -> Column:
    """The date that a text names, as ISO text: a day, or the year and month where it tells no more.

    Knows "10/03/2022", "10/2023", "outubro de 2023", and "há 6 meses" or "há dois anos" before the ``exam`` day.
    """
    day = F.date_format(F.try_to_timestamp(_first(r"(\d{2}/\d{2}/\d{4})", text), F.lit("dd/MM/yyyy")), "yyyy-MM-dd")
    numbers = _first(r"(?<![\d/])((?:0[1-9]|1[0-2])/(?:19|20)\d\d)(?!\d)", text)
    named = r"(?iu)\b(" + "|".join(m[:3] for m in MONTHS) + r")\p{L}*\.?\s*(?:de\s+|/\s*)?((?:19|20)\d\d)\b"
    number = F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), F.lower(_first(named, text)))
    month = F.concat_ws("-", F.right(numbers, F.lit(4)), F.left(numbers, F.lit(2)))
    month = F.when(numbers.isNotNull(), month).when(number > 0, F.concat(_first(named, text, 2), F.lit("-"), F.lpad(number.cast("string"), 2, "0")))
    span = r"(?iu)\bh[áa]\s+(?:cerca de\s+)?(\d{1,3}|" + "|".join(SMALL_NUMBERS) + r")\s+(m[êe]s(?:es)?|anos?)\b"
    words = F.create_map(*[F.lit(x) for pair in SMALL_NUMBERS.items() for x in pair])
    amount = F.coalesce(_first(span, text).try_cast("int"), F.try_element_at(words, F.lower(_first(span, text))))
    months = amount * F.when(F.lower(_first(span, text, 2)).startswith("ano"), 12).otherwise(1)
    return F.coalesce(day, month, F.date_format(F.add_months(exam, -months), "yyyy-MM"))


def map_prior_comparison(reports: DataFrame) -> DataFrame:
    """Whether prior exams, images or reports were compared, and the prior date as ISO text (see :func:`prior_date`)."""
    t = composed(_text())
    negated = t.rlike(r"(?iu)sem (?:exames?|estudos?) (?:anteriores|pr[ée]vios)")
    compared = t.rlike(r"(?iu)compara(?:do|da|[çc][ãa]o) (?:com|a) (?:o |a )?(?:exame|estudo|mamografia)") & ~negated
    passage = _first(r"(?iu)((?:anterior|pr[ée]vi[oa]|compara(?:do|da|[çc][ãa]o) (?:com|a) )[^\n]*)", t)
    done = F.col(DATE_COL) if DATE_COL in reports.columns else F.lit(None).cast("string")
    exam = F.coalesce(*[F.try_to_timestamp(done, F.lit(f)) for f in EXAM_DATE_FORMATS]).cast("date")
    return reports.select(
        *KEY,
        compared.alias("disponivel"),
        (compared & t.rlike(r"(?iu)imagens")).alias("imagens_disponiveis"),
        (compared & t.rlike(r"(?iu)laudos? (?:anteriores|pr[ée]vios)")).alias("laudos_disponiveis"),
        F.when(compared, prior_date(passage, exam)).alias("exame_data"),
    )


GENES = ("BRCA1", "BRCA2", "TP53", "PTEN", "CDH1", "STK11", "ATM", "CHEK2", "PALB2")


def map_history(reports: DataFrame) -> DataFrame:
    """Body measures, hormone therapy, family history, genes and prior procedures, when stated."""
    t = composed(_text())
    stands = affirmed(t)

    def measure(word: str) -> Column:
        return _number(_first(r"(?iu)" + word + r"\s*:?\s*(\d+(?:[.,]\d+)?)", t))

    def stated(pattern: str) -> Column:
        """True where the text says so, false where it denies it, null where it is silent."""
        return F.when(stands.rlike("(?iu)" + pattern), F.lit(True)).when(t.rlike("(?iu)" + pattern), F.lit(False))

    family = _first(r"(?iu)hist[óo]ria familiar[^\n.]*?c[âa]ncer de mama[^\n.]*?\(?(m[ãa]e|irm[ãa]|tia|av[óo]|filha|prima)", t)
    return reports.select(
        *KEY,
        measure("peso").alias("peso"),
        measure("altura").alias("altura"),
        measure("IMC").alias("imc"),
        stated(r"reposi[çc][ãa]o hormonal|\bTRH\b").alias("terapia_reposicao_hormonal"),
        stated(r"hist[óo]ria familiar[^\n.]*c[âa]ncer de mama").alias("historia_familiar_cancer_mama"),
        family.alias("familiar"),
        F.array_compact(F.array(*[F.when(t.rlike(r"\b" + g + r"\b(?![^\n.;,]{0,20}(?iu)negativ)"), F.lit(g)) for g in GENES])).alias("mutacoes"),
        stated(r"bi[óo]psia (?:percut[âa]nea )?pr[ée]via").alias("biopsia_percutanea_previa"),
        stated(r"cirurgia (?:pr[ée]via|conservadora|de les[ãa]o benigna)|nodulectomia").alias("cirurgia_previa_lesoes_benignas"),
        stated(r"pr[óo]tese|mamoplastia de aumento|mastoplastia aditiva|implante").alias("mastoplastia_aditiva_previa"),
        stated(r"mamoplastia redutora|mastoplastia redutora").alias("mastoplastia_redutora_previa"),
    )


# -- findings ---------------------------------------------------------------------------------

def _finding_sentences(text: Column) -> Column:
    """The sentences of the analysis section, wrapped lines joined."""
    text = composed(text)
    body = F.coalesce(section(text, "AN[ÁA]LISE"), section(text, "ACHADOS"), F.lit(""))
    joined = F.regexp_replace(body, r",[ \t]*\r?\n[ \t]*", ", ")
    # A line that goes on in lower case or with a number belongs to the sentence before it.
    joined = F.regexp_replace(joined, r"(?<=[^.:;\s])[ \t]*\r?\n[ \t]*(?=[\p{Ll}\d(])", " ")
    return F.split(joined, r"(?<=[.;!?])\s+|\r?\n")


def with_findings(reports: DataFrame) -> DataFrame:
    """The reports with ``_achados``, an array of their lesions' ``texto``, ``tipo`` and ``lado``."""
    # Fenced, since the expressions below read the lesions many times.
    reports = jsonv.fenced(reports, {"_lesions": lesions(_finding_sentences(_text()))})
    with_side = F.col("_lesions")
    others = F.filter(with_side, lambda k: k["tipo"] != "calcificacoes")
    calcs = F.filter(with_side, lambda k: k["tipo"] == "calcificacoes")

    def merged(side: Column | None) -> Column:
        group = F.filter(calcs, lambda k: k["lado"].eqNullSafe(side) if side is not None else k["lado"].isNull())
        text = F.array_join(F.transform(group, lambda k: k["texto"]), " ")
        return F.when(F.size(group) > 0, F.array(F.struct(text.alias("texto"), F.lit("calcificacoes").alias("tipo"), side.alias("lado") if side is not None else F.lit(None).cast("string").alias("lado"))))

    empty = F.array().cast("array<struct<texto:string,tipo:string,lado:string>>")
    findings = F.concat(
        others,
        F.coalesce(merged(F.lit("direita")), empty),
        F.coalesce(merged(F.lit("esquerda")), empty),
        F.coalesce(merged(None), empty),
    )
    return reports.withColumn("_achados", findings).drop("_lesions")


def split_findings(reports: DataFrame) -> DataFrame:
    """One typed, numbered finding per lesion; one breast's calcifications merge into one."""
    rows = with_findings(reports.select(*KEY, TEXT_COL)).select(*KEY, F.posexplode("_achados").alias("posicao", "_f"))
    return rows.select(
        *KEY,
        F.col("posicao").cast("int").alias("posicao"),
        F.concat(F.lit("achado_"), (F.col("posicao") + 1).cast("string")).alias("id_achado"),
        F.col("_f.tipo").alias("tipo_achado"),
        F.col("_f.lado").alias("lateralidade"),
        F.col("_f.texto").alias("texto"),
    )


QUADRANTS = (
    (r"\bQSE\b|(?iu)quadrante superior (?:externo|lateral)", "superior_externo"),
    (r"\bQSI\b|(?iu)quadrante superior (?:interno|medial)", "superior_interno"),
    (r"\bQIE\b|(?iu)quadrante inferior (?:externo|lateral)", "inferior_externo"),
    (r"\bQII\b|(?iu)quadrante inferior (?:interno|medial)", "inferior_interno"),
    (r"(?iu)retroareolar|central|regi[ãa]o areolar", "central_retroareolar"),
)
DEPTH = ((r"(?iu)ter[çc]o anterior", "anterior"), (r"(?iu)ter[çc]o m[ée]dio", "media"), (r"(?iu)ter[çc]o posterior", "posterior"))


def map_location(reports: DataFrame) -> DataFrame:
    """Each finding's side, quadrant, clock position, depth, nipple distance and correlate."""
    f = split_findings(reports)
    t = F.col("texto")
    clock = _first(r"(?iu)[àa]s?\s+(\d{1,2})\s*(?:h\b|horas?)", t).try_cast("int")
    return f.select(
        *KEY,
        "posicao",
        "id_achado",
        "lateralidade",
        _choose(t, QUADRANTS).alias("quadrante"),
        clock.alias("posicao_horaria"),
        _choose(t, DEPTH).alias("profundidade"),
        _number(_first(r"(?iu)(\d+(?:[.,]\d+)?)\s*mm do mamilo", t)).alias("distancia_mamilo_mm"),
        F.when(t.rlike(r"(?iu)palp[áa]vel|queixa|referid"), F.lit("correlação com achado clínico")).alias(
            "correspondencia_achado_clinico"
        ),
    )


MASS_SHAPE = ((r"(?iu)\boval", "oval"), (r"(?iu)redond", "redonda"), (r"(?iu)irregular", "irregular"))
MASS_MARGIN = (
    (r"(?iu)espiculad", "espiculada"),
    (r"(?iu)microlobulad", "microlobulada"),
    (r"(?iu)mal definid|indistint|impreci", "indistinta_mal_definida"),
    (r"(?iu)obscurecid", "obscurecida"),
    (r"(?iu)circunscrit|bem definid", "circunscrita"),
)
MASS_DENSITY = (
    (r"(?iu)alta densidade|hiperdens", "alta_densidade"),
    (r"(?iu)isodens|densidade igual", "isodensa_densidade_igual"),
    (r"(?iu)baixa densidade|hipodens", "baixa_densidade"),
    (r"(?iu)gordura", "contem_gordura"),
)
# Calcification morphologies: the first five suspicious, the others typically benign. A text that
# names both kinds counts as suspicious.
CALC_MORPHOLOGY = (
    (r"(?iu)heterogeneamente grosseir|grosseir[ao]s? (?:e )?heterog", "heterogeneamente_grosseiras"),
    (r"(?iu)amorf", "amorfas"),
    (r"(?iu)pleom[óo]rfic", "finamente_pleomorficas"),
    (r"(?iu)lineares finas", "lineares_finas"),
    (r"(?iu)ramificad", "ramificadas"),
    (r"(?iu)anelar|casca de ovo", "anelar"),
    (r"(?iu)\bredond|puntiform", "redonda"),
    (r"(?iu)cut[âa]ne|de pele", "pele"),
    (r"(?iu)vascular", "vascular"),
    (r"(?iu)pipoca|grosseiras?\b", "grosseira_pipoca"),
    (r"(?iu)distr[óo]fic", "distrofica"),
    (r"(?iu)leite de c[áa]lcio", "leite_calcio"),
    (r"(?iu)sutura", "suturas"),
    (r"(?iu)tipicamente benign", "outras_tipicamente_benignas"),
)
SUSPICIOUS_MORPHOLOGY = tuple(v for _, v in CALC_MORPHOLOGY[:5])
CALC_DISTRIBUTION = (
    (r"(?iu)agrupad", "agrupadas"),
    (r"(?iu)segmentar", "segmentar"),
    (r"(?iu)regional", "regional"),
    (r"(?iu)difus", "difusa"),
    (r"(?iu)linear", "linear"),
)
ASYMMETRY = ((r"(?iu)global", "aumento_global"), (r"(?iu)focal", "aumento_focal"))
DISTORTION = ((r"(?iu)radiotransparente|radiolucente", "com_centro_radiotransparente"), (r"(?iu)opac", "com_centro_opaco"))
ASSOCIATED = (
    (r"(?iu)retra[çc][ãa]o (?:da )?pele|retra[çc][ãa]o cut[âa]nea", "retracao_cutanea"),
    (r"(?iu)espessamento (?:da )?pele|espessamento cut[âa]neo", "espessamento_cutaneo"),
    (r"(?iu)trabecular", "espessamento_trabecular"),
    (r"(?iu)retra[çc][ãa]o (?:do )?mamil", "retracao_mamilo"),
    (r"(?iu)adenopatia|linfonodo axilar (?:aumentado|suspeito)", "adenopatia_axilar"),
)


def map_descriptors(reports: DataFrame) -> DataFrame:
    """Descriptors of each finding by its type; descriptors of other types stay null."""
    f = split_findings(reports)
    t = F.col("texto")
    kind = F.col("tipo_achado")

    def only(name: str, value: Column) -> Column:
        return F.when(kind == name, value)

    morph = _choose(t, CALC_MORPHOLOGY)
    return f.select(
        *KEY,
        "posicao",
        "id_achado",
        "tipo_achado",
        only("massa", _choose(t, MASS_SHAPE)).alias("massa_forma"),
        only("massa", _choose(t, MASS_MARGIN)).alias("massa_margens"),
        only("massa", _choose(t, MASS_DENSITY)).alias("massa_densidade"),
        only("calcificacoes", morph).alias("calc_morfologia"),
        only(
            "calcificacoes",
            F.when(morph.isin(*SUSPICIOUS_MORPHOLOGY), F.lit("morfologia_suspeita")).when(
                morph.isNotNull(), F.lit("tipicamente_benigna")
            ),
        ).alias("calc_morfologia_tipo"),
        only("calcificacoes", _choose(t, CALC_DISTRIBUTION)).alias("calc_distribuicao"),
        only("assimetrias", _choose(t, ASYMMETRY)).alias("assimetria_tipo"),
        only("distorcoes_arquiteturais", _choose(t, DISTORTION)).alias("distorcao_tipo"),
        _all(t, ASSOCIATED).alias("alteracoes_associadas"),
    )


EVOLUTION = (
    (r"(?iu)est[áa]vel|inalterad|sem altera[çc][ãa]o evolutiva", "estavel"),
    (r"(?iu)aument", "aumentou"),
    (r"(?iu)diminu|redu[çz]", "diminuiu"),
    (r"(?iu)\bnov[oa]\b|surgiu|aparecimento", "novo"),
)


def map_size(reports: DataFrame) -> DataFrame:
    """Each finding's largest diameter in millimetres and its change since the prior exam."""
    f = split_findings(reports)
    t = F.col("texto")

    def sides(unit: str, factor: int) -> Column:
        """Every number of each ``a x b x c`` measure in a unit, in millimetres."""
        measures = F.regexp_extract_all(t, F.lit(r"(?iu)(\d+(?:[.,]\d+)?(?:\s*x\s*\d+(?:[.,]\d+)?)*)\s*" + unit + r"\b(?! do mamilo)"), 1)
        return F.transform(F.flatten(F.transform(measures, lambda m: F.split(m, r"(?i)\s*x\s*"))), lambda n: _number(n) * factor)

    sizes = F.concat(sides("mm", 1), sides("cm", 10))
    return f.select(
        *KEY,
        "posicao",
        "id_achado",
        F.array_max(sizes).alias("maior_diametro_mm"),
        _choose(t, EVOLUTION).alias("evolucao"),
    )


EXTRA_IMAGING = (
    (r"(?iu)compress[ãa]o localizada", "compressao_localizada"),
    (r"(?iu)magnifica", "magnificacao"),
    (r"(?iu)incid[êe]ncias? (?:adicion|complementar)", "outras_incidencias"),
    (r"(?iu)tomoss[ií]ntese", "tomossintese"),
    (r"(?iu)ultrass", "ultrassom"),
    (r"(?iu)(?:exames?|imagens?|mamografias?) (?:anteriores|pr[ée]vi)", "solicitar_imagens_previas"),
)
# The device says more than the guidance: "biópsia por estereotaxia (vacuum)".
BIOPSY = (
    (r"(?iu)vacuum|v[áa]cuo", "vacuum"),
    (r"(?iu)\bcore\b|agulha grossa", "core"),
    (r"(?iu)estereot", "guiada_estereotaxia"),
    (r"(?iu)tomoss[ií]ntese", "guiada_tomossintese"),
    (r"(?iu)ultrass", "guiada_ultrassom"),
)


def map_followup(reports: DataFrame) -> DataFrame:
    """The recommendation mapped to the follow-up field of the stated category.

    If the report states none, the wording of its impression tells which field it belongs to.
    """
    text = composed(_text())
    conclusion = conclusion_from_text(text)
    t = F.coalesce(conclusion, text)
    cat = birads_from_text(text)
    biopsy = conclusion.rlike(r"(?iu)bi[óo]psia")
    more = conclusion.rlike(r"(?iu)complement|adiciona")
    soon = conclusion.rlike(r"(?iu)(?:6|seis) meses")
    implied = F.when(biopsy, "4").when(more, "0").when(soon, "3").when(conclusion.isNotNull(), "2")
    field = F.coalesce(cat, implied)
    months = _choose(t, ((r"(?iu)(?:2|dois) anos|24 meses|bienal", "24"), (r"(?iu)anual|12 meses|(?:1|um) ano\b", "12")))
    conduct = _choose(t, ((r"(?iu)(?:6|seis) meses", "seguimento_6_meses"), (r"(?iu)bi[óo]psia", "biopsia_opcional")))
    histology = _first(r"(?iu)([^\n.]*(?:histopatol[óo]gic|carcinoma|anatomopatol)[^\n.]*)", text)
    return reports.select(
        *KEY,
        cat.alias("birads_texto"),
        F.when(field == "0", _all(t, EXTRA_IMAGING)).alias("categoria_0_recursos_adicionais"),
        F.when(field.isin("1", "2"), months).alias("categoria_1_2_seguimento_meses"),
        F.when(field == "3", conduct).alias("categoria_3_conduta"),
        F.when(field.isin("4", "5"), _choose(t, BIOPSY)).alias("categoria_4_5_biopsia"),
        F.when(field == "6", F.trim(histology)).alias("categoria_6_confirmacao_histopatologica"),
    )


def rule_model_agreement(results: DataFrame) -> DataFrame:
    """Agreement of the model's BI-RADS and density with the text rules, over successful rows."""
    t = _text()
    ok = results.filter(F.col("processamento_sucesso")).select(
        F.col("birads").alias("m_birads"),
        birads_from_text(t).alias("r_birads"),
        F.col("acr").alias("m_acr"),
        density_from_text(t).alias("r_acr"),
    )
    aggs = []
    for field in ("birads", "acr"):
        both = F.col(f"m_{field}").isNotNull() & F.col(f"r_{field}").isNotNull()
        aggs.append(F.count_if(both).alias(f"c_{field}"))
        aggs.append(F.count_if(both & (F.col(f"m_{field}") == F.col(f"r_{field}"))).alias(f"i_{field}"))
    agg = ok.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("campo"), F.col(f"c_{f}").cast("long").alias("comparados"),
                     F.col(f"i_{f}").cast("long").alias("iguais"))
            for f in ("birads", "acr")
        ]
    )
    from laudex.plans.analytics import ratio

    long = agg.select(F.inline(rows))
    return long.select("campo", "comparados", "iguais", ratio(F.col("iguais"), F.col("comparados"), 4).alias("concordancia"))


__all__ = [
    "map_birads", "map_density", "conclusion_text", "map_technique", "map_setting", "map_prior_comparison",
    "map_history", "split_findings", "map_location", "map_descriptors", "map_size", "map_followup",
    "rule_model_agreement", "rules",
]
