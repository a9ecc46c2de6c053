"""Extraction over a report-text column: blank guard, chat prompts, and model calls.

The model call is the one step that must run in Python. :func:`llm_extract` runs it with
``mapInArrow``: one client per partition, Arrow batches in and out, a bounded thread pool per
task, a timeout and retries with backoff. Python gets the report texts and puts a prompt around each
one only when it is sent, so a task never holds the template more than a few times. Spark cannot see the cost of a call, so callers
repartition the input to the concurrency they want (tasks times threads) before calling, and
write the replies once (:func:`laudex.sources.sinks.materialize_once`) before any branch
reads them, since a task retry repeats its calls.

The caller supplies ``client_factory``: a function of no arguments, called once per
partition on the executor, that returns ``complete(messages, settings)``. Its answer is the reply's
text, or a :class:`Reply` that also knows the server's own times. No endpoint is configured by
default, and report text never reaches logs or error messages.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laudex.functions import jsonv
from laudex.spec import Spec, mammography, prompt_instructions
from laudex.sources.tables import ID_COL, ORDER_COL, TEXT_COL

SYSTEM_MESSAGE = (
    "Você estrutura laudos de mamografia em JSON seguindo exatamente o template fornecido. "
    "Responda somente com o JSON."
)
REPORT_HEADING = "Texto do laudo:"
SEPARATOR = "-" * 40
JSON_ONLY_REMINDER = "A resposta deve começar com { e terminar com }; não acrescente comentários."


@dataclass(frozen=True)
class Reply:
    """A reply with the server's own times, and the error where the server reports one (``Type: message``)."""

    text: str | None
    latency_s: float | None = None
    processed_at: dt.datetime | None = None
    error: str | None = None


Client = Callable[[list[dict], dict], str | Reply | None]


@dataclass(frozen=True)
class ExtractionSpec:
    """What to send and how: template, instructions and model settings."""

    model: str
    template: Spec = field(default_factory=mammography)
    instructions: str = field(default_factory=prompt_instructions)
    temperature: float = 0.1
    max_tokens: int = 4096
    timeout_s: float = 120.0
    retries: int = 2
    backoff_s: float = 1.0
    threads: int = 4

    def settings(self) -> dict:
        return {
            "model": self.model,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
            "timeout": self.timeout_s,
        }


def blank_guard(reports: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
    """Per report row: id, order number and whether the text is blank (null, empty, white space)."""
    return reports.select(ID_COL, ORDER_COL, jsonv.is_blank(F.col(text_col)).alias("vazio"))


def _around_text(spec: ExtractionSpec) -> tuple[str, str]:
    """What the user message holds before and after the report's text."""
    head = "\n\n".join(
        [spec.instructions.strip(), "TEMPLATE JSON:", spec.template.as_text(), SEPARATOR, REPORT_HEADING]
    )
    tail = "\n".join(["", SEPARATOR, JSON_ONLY_REMINDER])
    return head + "\n", tail


def user_prompt(text: Column, spec: ExtractionSpec) -> Column:
    """Instructions, template, the report between separators, and a JSON-only reminder."""
    head, tail = _around_text(spec)
    return F.concat(F.lit(head), text, F.lit(tail))


def prompt_build(reports: DataFrame, spec: ExtractionSpec, text_col: str = TEXT_COL) -> DataFrame:
    """Chat messages for every non-blank report: a system message, then the user message."""
    rows = reports.filter(~jsonv.is_blank(F.col(text_col)))
    return rows.select(ID_COL, ORDER_COL, _messages(F.col(text_col), spec).alias("mensagens"))


def _messages(text: Column, spec: ExtractionSpec) -> Column:
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_MESSAGE).alias("content")),
        F.struct(F.lit("user").alias("role"), user_prompt(text, spec).alias("content")),
    )


CALL_OUTPUT = (
    "modelo string, tentativa int, chamado_em timestamp, processado_em timestamp, latencia_s double, resposta string, erro_chamada string"
)


_CALL_TYPES = {
    "modelo": pa.string(), "tentativa": pa.int32(), "chamado_em": pa.timestamp("us", "UTC"), "processado_em": pa.timestamp("us", "UTC"),
    "latencia_s": pa.float64(), "resposta": pa.string(), "erro_chamada": pa.string(),
}
#: So many reports for each thread are taken out of a batch at a time.
_TURN = 64


def _call_one(client: Client, messages: list[dict], settings: dict, spec: ExtractionSpec) -> tuple:
    """When the call was made and processed, how long it took, the reply and the error."""
    started = dt.datetime.now(dt.timezone.utc)
    last_error = None
    for attempt in range(spec.retries + 1):
        t0 = time.monotonic()
        try:
            reply = client(messages, settings)
            if not isinstance(reply, Reply):
                reply = Reply(reply, time.monotonic() - t0)
            return started, reply.processed_at, reply.latency_s, reply.text, reply.error
        except Exception as exc:  # the error type and message, never the report text
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt < spec.retries:
                time.sleep(spec.backoff_s * (2**attempt))
    return started, None, None, None, last_error


def llm_extract(
    reports: DataFrame,
    spec: ExtractionSpec,
    client_factory: Callable[[], Client],
    text_col: str = TEXT_COL,
    keys: tuple[str, ...] = (ID_COL, ORDER_COL),
    metadata: str | None = None,
    attempt: int = 1,
) -> DataFrame:
    """One model call per non-blank report: its ``keys``, then the call as in the log ``respostas``.

    Blank texts are filtered out before any call. Each partition builds one client and runs
    at most ``spec.threads`` calls at a time; a call that keeps failing yields a row with
    ``erro_chamada`` set instead of failing the task. ``keys`` name the columns that tell which report
    a reply belongs to. ``metadata`` names a column that the client finds in its settings, under
    ``metadata``, for what a service wants to know about a request besides its text.
    """
    rows = reports.filter(~jsonv.is_blank(F.col(text_col)))
    extra = F.col(metadata) if metadata else F.lit(None).cast("string")
    texts = rows.select(*keys, F.col(text_col).alias("_text"), extra.alias("_metadata"))
    head, tail = _around_text(spec)
    schema = T.StructType([*rows.select(*keys).schema.fields, *T.StructType.fromDDL(CALL_OUTPUT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        threads = max(1, spec.threads)

        def ask(row: tuple) -> tuple:
            settings = spec.settings() | ({"metadata": row[1]} if metadata else {})
            messages = [{"role": "system", "content": SYSTEM_MESSAGE}, {"role": "user", "content": head + row[0] + tail}]
            return spec.model, attempt, *_call_one(client, messages, settings, spec)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                for begin in range(0, batch.num_rows, _TURN * threads):
                    part = batch.slice(begin, _TURN * threads)
                    done = zip(*pool.map(ask, zip(part["_text"].to_pylist(), part["_metadata"].to_pylist())))
                    calls = [pa.array(values, kind) for values, kind in zip(done, _CALL_TYPES.values())]
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(keys)], *calls], names=schema.names)

    return texts.mapInArrow(run, schema)


def openai_compatible_client(url: str, token: str) -> Callable[[], Client]:
    """A client factory for an OpenAI-compatible chat-completions endpoint (stdlib only).

    Returns the text of the first choice. The endpoint and token are the caller's; nothing
    is configured by default.
    """

    def factory() -> Client:
        import json
        import urllib.request

        def complete(messages: list[dict], settings: dict) -> str:
            body = json.dumps(
                {
                    "model": settings["model"],
                    "messages": messages,
                    "temperature": settings["temperature"],
                    "max_tokens": settings["max_tokens"],
                }
            ).encode("utf-8")
            request = urllib.request.Request(
                url,
                data=body,
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {token}"},
            )
            with urllib.request.urlopen(request, timeout=settings["timeout"]) as response:
                payload = json.loads(response.read().decode("utf-8"))
            return payload["choices"][0]["message"]["content"]

        return complete

    return factory
