"""Ready-to-run jobs over a folder holding the four tables as Parquet.

Each job takes ``(spark, base)``, where ``base`` is the folder with ``laudos``, ``respostas``,
``execucoes`` and ``exportacoes``, and returns a DataFrame. Jobs that write (the results
table, exports, lots) write under the session's ``spark.checkpoint.dir``, in a folder named
after the job and its inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudex import session
from laudex.operators import envelope, fields, rescue, validate
from laudex.plans import analytics, cascade, clinic, deliveries, offline, reports, runs, second_reader, structure
from laudex.sources import sinks
from laudex.sources.csv_text import csv_scan
from laudex.sources.tables import ID_COL, read_calls, read_exports, read_outside_reports, read_reports, read_runs

COMPARE_A = "llm-grande-70b"
COMPARE_B = "llm-rapido-8b"
PENDING_MODEL = "llm-rapido-8b"
SEARCH_TERM = "calcificações"
LOOKUP_ID = "0031770001"


def _inputs(spark: SparkSession, base: str):
    return read_reports(spark, base), read_calls(spark, base), read_runs(spark, base)


def results(spark: SparkSession, base: str, fields: tuple[str, ...] = structure.DERIVED_FIELDS) -> DataFrame:
    """The results table plan (not written), with the derived ``fields`` that a query reads."""
    return structure.structure_reports(*_inputs(spark, base), fields=fields)


def flagged(spark: SparkSession, base: str, fields: tuple[str, ...] = structure.DERIVED_FIELDS) -> DataFrame:
    """The results table plan with the validation flag of each row's chosen call."""
    return reports.flagged_results(*_inputs(spark, base), fields=fields)


def structure_reports(spark: SparkSession, base: str) -> DataFrame:
    """Production run: build the results table, replace it on storage, and read it back."""
    target = session.work_path(spark, "laudos_estruturados", base)
    sinks.table_overwrite(results(spark, base), target, lookup=(ID_COL,))
    return sinks.table_scan(spark, target)


def _calls(spark: SparkSession, base: str) -> DataFrame:
    return read_calls(spark, base)


def _spread_calls(spark: SparkSession, base: str) -> DataFrame:
    """The call log for jobs that parse every reply where they read it.

    Parsing costs far more than moving a reply, so a log in fewer splits than there are cores is
    dealt over all of them first. A log with enough splits is read as it lies.
    """
    calls, cores = _calls(spark, base), spark.sparkContext.defaultParallelism
    return calls.repartition(cores, "id_chamada") if calls.rdd.getNumPartitions() < cores else calls


# -- per call --------------------------------------------------------------------------------

def json_span(spark, base):
    return envelope.json_span(_spread_calls(spark, base))


def json_check(spark, base):
    return envelope.json_check(_spread_calls(spark, base))


def call_envelope(spark, base):
    return envelope.call_envelope(_spread_calls(spark, base))


def call_telemetry(spark, base):
    return envelope.call_telemetry(_spread_calls(spark, base))


def rescue_replies(spark, base):
    """The readable sections of replies whose JSON is broken."""
    return rescue.rescue_replies(_spread_calls(spark, base))


def key_fields(spark, base):
    return fields.key_fields(_spread_calls(spark, base))


def key_fields_extended(spark, base):
    return fields.key_fields_extended(_spread_calls(spark, base))


def section_confidence(spark, base):
    return fields.section_confidence(_spread_calls(spark, base))


def confidence_band(spark, base):
    return fields.confidence_band(_spread_calls(spark, base))


def model_notes(spark, base):
    return fields.model_notes(_spread_calls(spark, base))


def findings_explode(spark, base):
    return fields.findings_explode(_spread_calls(spark, base))


def typed_report(spark, base):
    return fields.typed_report(_spread_calls(spark, base))


def validate_shape(spark, base):
    return validate.validate(_spread_calls(spark, base), ("shape",))


def validate_types(spark, base):
    return validate.validate(_spread_calls(spark, base), ("types",))


def validate_enums(spark, base):
    return validate.validate(_spread_calls(spark, base), ("enums",))


def validate_ranges(spark, base):
    return validate.validate(_spread_calls(spark, base), ("ranges",))


def validate_consistency(spark, base):
    return validate.validate(_spread_calls(spark, base), ("consistency",))


def validation_flag(spark, base):
    return validate.validation_flag(_spread_calls(spark, base))


def call_log_duplicates(spark, base):
    return runs.call_log_duplicates(_calls(spark, base))


def run_report(spark, base):
    return runs.run_report(read_runs(spark, base), _spread_calls(spark, base))


def latency_percentiles(spark, base):
    return runs.latency_percentiles(_calls(spark, base))


# -- per report row --------------------------------------------------------------------------

def blank_guard(spark, base):
    from laudex.operators.extract import blank_guard as guard

    return guard(read_reports(spark, base))


def input_profile(spark, base):
    return runs.input_profile(read_reports(spark, base))


def input_contract(spark, base):
    return runs.input_contract(read_reports(spark, base))


def pending_reports(spark, base):
    return runs.pending_reports(read_reports(spark, base), _calls(spark, base), PENDING_MODEL)


def preview(spark, base):
    """A look at the first rows of the results table."""
    return analytics.preview(results(spark, base))


def suspicious_all(spark, base):
    return analytics.suspicious_all(results(spark, base))


def text_search(spark, base):
    return analytics.text_search(results(spark, base, ("birads",)), SEARCH_TERM)


def lookup_by_id(spark, base):
    return analytics.lookup_by_id(results(spark, base, ()), LOOKUP_ID)


def suspicious_on_day(spark, base):
    return analytics.suspicious_on_day(results(spark, base, ("birads", "acr", "num_achados", "confianca_media")), runs=read_runs(spark, base))


def failed_on_day(spark, base):
    return analytics.failed_on_day(results(spark, base, ()), runs=read_runs(spark, base))


def low_confidence(spark, base):
    return analytics.low_confidence(results(spark, base, ("birads", "confianca_media")))


def run_stats(spark, base):
    return analytics.run_stats(results(spark, base, ("birads", "acr")))


def birads_counts(spark, base):
    return analytics.birads_counts(results(spark, base, ("birads",)))


def error_counts(spark, base):
    return analytics.error_counts(results(spark, base, ()))


def quality_gate(spark, base):
    return analytics.quality_gate(results(spark, base, ("confianca_media",)))


def birads_distribution(spark, base):
    return analytics.birads_distribution(results(spark, base, ("birads",)))


def acr_distribution(spark, base):
    return analytics.acr_distribution(results(spark, base, ("acr",)))


def findings_distribution(spark, base):
    return analytics.findings_distribution(results(spark, base, ("num_achados",)))


def suspicious_top(spark, base):
    return analytics.suspicious_top(results(spark, base, ("birads", "acr", "num_achados")))


def failed_sample(spark, base):
    return analytics.failed_sample(results(spark, base, ()))


def review_sample(spark, base):
    return analytics.review_sample(results(spark, base, ("birads", "acr", "num_achados")))


def review_queue(spark, base):
    return analytics.review_queue(flagged(spark, base, ("birads", "confianca_media")))


def quality_summary(spark, base):
    return analytics.quality_summary(flagged(spark, base, ("birads", "num_achados", "confianca_media")))


def daily_triage(spark, base):
    return analytics.daily_triage(flagged(spark, base, ("birads", "confianca_media")))


def batch_summary(spark, base):
    return analytics.batch_summary(results(spark, base, ()))


def result_summary(spark, base):
    return analytics.result_summary(results(spark, base, ("birads", "acr", "num_achados")))


def findings_json(spark, base):
    return reports.findings_json(*_inputs(spark, base))


def id_stamp(spark, base):
    return reports.id_stamp(*_inputs(spark, base))


def structure_batch_dev(spark, base):
    """Development batch, also written as UTF-8 JSON Lines; returns the written rows."""
    batch = reports.structure_batch_dev(*_inputs(spark, base))
    target = f"{session.work_path(spark, 'structure_batch_dev', base)}/{uuid.uuid4().hex}"
    sinks.write_json_lines(batch, target, nested={"laudo_estruturado": F.try_parse_json(F.col("laudo_estruturado"))})
    return spark.read.schema(batch.schema).json(target)


def export_results_json(spark, base):
    target = f"{session.work_path(spark, 'export_results_json', base)}/{uuid.uuid4().hex}"
    return reports.export_results_json(results(spark, base), target)


def reprocess_failed(spark, base):
    """Retry failed first attempts with later ones; the merged table goes to a new folder."""
    reports_df, calls, runs_df = _inputs(spark, base)
    target = f"{session.work_path(spark, 'reprocess_failed', base)}/{uuid.uuid4().hex}"
    first = sinks.materialize_once(structure.structure_reports(reports_df, calls, runs_df, max_attempt=1), f"{target}-primeira")
    merged = reports.reprocess_failed(first, calls, runs_df)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def resume_batched_run(spark, base):
    """Run in lots; a stopped run goes on where it was, and changed tables start a new run."""
    inputs = _inputs(spark, base)
    out = session.work_path(spark, "resume_batched_run", base, "lots=16", "lot-rule=exam-key", session.content_key(*inputs))
    return reports.resume_batched_run(spark, *inputs, out=out)


def model_cascade(spark, base):
    """The fast model for every report, and the large one for those it fails on or leaves in doubt."""
    reports_df, calls, runs_df = _inputs(spark, base)
    target = f"{session.work_path(spark, 'model_cascade', base)}/{uuid.uuid4().hex}"
    first = reports.flagged_results(reports_df, calls, runs_df, cascade.FAST_MODEL)
    return cascade.model_cascade(sinks.materialize_once(first, target), calls, runs_df)


def structure_offline(spark, base):
    """Structure outside clinics' reports by the text rules, save them as a results table, and read it back."""
    target = session.work_path(spark, "laudos_externos_estruturados", base)
    sinks.table_overwrite(offline.structure_offline(read_outside_reports(spark, base)), target)
    return sinks.table_scan(spark, target).select(
        "id_laudo", "CD_ATENDIMENTO", "CD_ORDEM", "processamento_sucesso", "erro_processamento",
        "birads", "acr", "lateralidade", "setting", "num_achados", "laudo_estruturado",
    )


def category_outliers(spark, base):
    """Exams whose category doesn't fit their findings; the reader's quality is saved beside the rows, in ``qualidade``."""
    target = f"{session.work_path(spark, 'category_outliers', base)}/{uuid.uuid4().hex}"
    exams = sinks.materialize_once(second_reader.exams_to_judge(results(spark, base, ("birads",))), f"{target}/exames")
    judged = sinks.materialize_once(second_reader.category_outliers(exams), f"{target}/linhas")
    second_reader.reader_quality(judged).write.parquet(f"{target}/qualidade")
    return judged


def followup_due(spark, base):
    return clinic.followup_due(*_inputs(spark, base))


def missed_suspicious(spark, base):
    return clinic.missed_suspicious(results(spark, base, ("birads",)))


def ungrounded_facts(spark, base):
    return clinic.ungrounded_facts(*_inputs(spark, base))


def service_audit(spark, base):
    return clinic.service_audit(*_inputs(spark, base))


def model_compare_summary(spark, base):
    return runs.model_compare_summary(*_inputs(spark, base), COMPARE_A, COMPARE_B)


def model_field_agreement(spark, base):
    return runs.model_field_agreement(*_inputs(spark, base), COMPARE_A, COMPARE_B)


# -- CSV exports -----------------------------------------------------------------------------

def csv_scan_exports(spark, base):
    return csv_scan(read_exports(spark, base))


def structure_csv_exports(spark, base):
    """Append the export files' structured rows to a results table; returns that table."""
    table = f"{session.work_path(spark, 'structure_csv_exports', base)}/{uuid.uuid4().hex}"
    rows, _ = reports.append_exports(spark, read_exports(spark, base), _calls(spark, base), read_runs(spark, base), table)
    return rows


def append_deliveries(spark, base):
    """First load, then all export files, delivered twice; returns what each load added."""
    reports_df, calls, runs_df = _inputs(spark, base)
    table = f"{session.work_path(spark, 'append_deliveries', base)}/{uuid.uuid4().hex}"
    deliveries.first_load(reports_df, calls, runs_df, table)
    for _ in range(2):
        deliveries.deliver(read_exports(spark, base), calls, runs_df, table)
    return deliveries.load_report(spark, table)


# -- rules over the report text --------------------------------------------------------------

def _rule(name: str):
    from laudex.operators import normalize

    op = getattr(normalize, name)

    def job(spark: SparkSession, base: str) -> DataFrame:
        return op(read_reports(spark, base))

    job.__name__ = name
    job.__doc__ = op.__doc__
    return job


map_birads = _rule("map_birads")
map_density = _rule("map_density")
conclusion_text = _rule("conclusion_text")
map_technique = _rule("map_technique")
map_setting = _rule("map_setting")
map_prior_comparison = _rule("map_prior_comparison")
map_history = _rule("map_history")
split_findings = _rule("split_findings")
map_location = _rule("map_location")
map_descriptors = _rule("map_descriptors")
map_size = _rule("map_size")
map_followup = _rule("map_followup")


def rule_model_agreement(spark, base):
    from laudex.operators.normalize import rule_model_agreement as agreement

    return agreement(results(spark, base))


def prompt_build(spark, base):
    from laudex.operators.extract import ExtractionSpec, prompt_build as build

    return build(read_reports(spark, base), ExtractionSpec(model=structure.DEFAULT_MODEL))
