"""Run batch inference with a user-supplied Python model, loaded once per Spark task."""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit, struct, when

from tillhouse.functions.text import MISSING_PLACEHOLDER
from tillhouse.operators.documents import Extractor

STATUS_OK = "OK"
UNREADABLE = "UNREADABLE"
STATUS_UNREADABLE = "CANNOT_READ_FILE"

Predict = Callable[[Sequence], Sequence]


@dataclass(frozen=True)
class BatchModel:
    """A model whose ``load`` returns a predict function mapping up to ``batch_size`` inputs to one output each."""

    load: Callable[[], Predict]
    batch_size: int = 64

    def start(self, isolate_failures: bool) -> Callable[[Sequence], list]:
        """Load the model and return a function that runs it on any number of inputs in batches.

        With ``isolate_failures``, a failed batch is retried one input at a time, and an input that still fails gets
        the exception as its output. If the model fails to load, every input gets the load exception.
        """
        try:
            predict = self.load()
        except Exception as exc:
            if not isolate_failures:
                raise
            return lambda inputs, cause=exc: [cause] * len(inputs)

        def predict_batch(inputs: Sequence) -> list:
            try:
                return [
                    output for _, output in zip(inputs, predict(inputs), strict=True)
                ]
            except Exception as exc:
                if not isolate_failures:
                    raise
                logging.getLogger("tillhouse").info(
                    "a model call on %d inputs failed: %r", len(inputs), exc
                )
                return (
                    [exc]
                    if len(inputs) == 1
                    else [predict_batch([item])[0] for item in inputs]
                )

        def predict_all(inputs: Sequence) -> list:
            offsets = range(0, len(inputs), self.batch_size)
            return [
                output
                for offset in offsets
                for output in predict_batch(inputs[offset : offset + self.batch_size])
            ]

        return predict_all


def _as_batch_model(model: BatchModel | Callable) -> BatchModel:
    """Wrap a plain function as a ``BatchModel`` that calls it once per input, unpacked as positional arguments."""
    if isinstance(model, BatchModel):
        return model
    return BatchModel(
        lambda: lambda inputs: [model(*args) for args in inputs], batch_size=1
    )


# Takes a prompt and a document's columns by name, and returns a response. Raises if it cannot generate one.
TextModel = Callable[[str, Mapping[str, Any]], str] | BatchModel


def generate_text(
    documents: DataFrame, prompt: Column, columns: Sequence[str], model: TextModel
) -> DataFrame:
    """Add the model's ``result`` and a ``status`` to every row. Failures are isolated per document.

    The model receives the prompt and the values of ``columns``. A ``BatchModel`` receives them as pairs.
    """
    batch_model = _as_batch_model(model)

    @arrow_udf("string")
    def generate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        predict = batch_model.start(isolate_failures=True)
        for prompts, records in batches:
            responses = predict(list(zip(prompts.to_pylist(), records.to_pylist())))
            yield pa.array(
                [text if isinstance(text, str) else None for text in responses],
                pa.string(),
            )

    # Marked non-deterministic so that the optimizer never calls the model a second time for a filter.
    results = documents.withColumn(
        "result", generate.asNondeterministic()(prompt, struct(*columns))
    )
    status = when(col("result").isNull(), UNREADABLE).otherwise(STATUS_OK)
    return results.withColumns(
        {"result": coalesce("result", lit(STATUS_UNREADABLE)), "status": status}
    )


def make_model_extractor(
    model: Callable[[str, Sequence[str]], Mapping[str, Any]] | BatchModel,
) -> Extractor:
    """Create an extractor backed by a model that takes a text and field names, and returns the extracted values."""
    batch_model = _as_batch_model(model)

    def extract(text: Column, fields: Sequence[str]) -> dict[str, Column]:
        def stringify_fields(output: Any) -> list[str | None] | None:
            if not isinstance(output, Mapping):
                return None
            return [
                None if output.get(field) is None else str(output[field])
                for field in fields
            ]

        @arrow_udf("array<string>")
        def extract_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = batch_model.start(isolate_failures=True)
            for documents in (texts.to_pylist() for texts in batches):
                results = map(
                    stringify_fields,
                    predict([(document, fields) for document in documents if document]),
                )
                yield pa.array(
                    [next(results) if document else None for document in documents],
                    pa.list_(pa.string()),
                )

        return {
            field: get(extract_values(text), index)
            for index, field in enumerate(fields)
        }

    return extract


def cover_sheet_model(prompt: str, manual: Mapping[str, Any]) -> str:
    """An offline model that identifies a manual by its title, equipment and part number."""
    parts = [
        manual[field]
        for field in ("document_title", "equipment_covered", "document_part_no")
    ]
    if not any(parts):
        raise ValueError("the manual has no legible cover sheet")
    return " | ".join(part or MISSING_PLACEHOLDER for part in parts)


def excerpting_memo_model(prompt: str, incident: Mapping[str, Any]) -> str:
    """An offline model that builds a repair memo from verbatim manual excerpts for the incident's error code."""
    code = incident["incident_code"]
    entries = re.split(
        r"(?=\bERR-[A-Z]+-\d+)", incident["diagnostics_and_error_codes"] or ""
    )
    diagnosis = " ".join(
        entry.strip()
        for entry in entries
        if code and re.match(rf"{re.escape(code)}\b", entry)
    )
    paragraphs = {
        "Terminal": f"{incident['terminal_model']}, lane {incident['pos_terminal_id'] or MISSING_PLACEHOLDER}",
        "Reported": " ".join(filter(None, [code, incident["text"]])),
        "Diagnosis": diagnosis
        or "The manual doesn't list this fault. Escalate to the equipment's vendor.",
        "Service": incident["fru_service_procedures"],
        "Until repaired": incident["offline_and_compliance_rules"],
    }
    heading = f"Repair memo for {incident['store_id'] or 'an unnamed store'}"
    return "\n".join(
        [heading, *(f"{topic}: {text}" for topic, text in paragraphs.items() if text)]
    )
