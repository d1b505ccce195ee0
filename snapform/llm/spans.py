"""Character spans found in a text: their Spark type, digests and redaction.

A span counts code points from the start of the text; its end is exclusive.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPAN_TYPE = ArrayType(
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
)
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def as_arrow(rows: list[list[tuple[str, int, int]]]) -> pa.Array:
    """Lists of (kind, start, end), one per text, as an Arrow array of SPAN_TYPE."""
    return pa.array(
        [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in rows], SPAN_ARROW
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined in the given order."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


@arrow_udf(StringType())
def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans replaced by `[kind]`; overlapping spans become one mark,
    that of the first. A null text stays null."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text and found:
            parts, at = [], 0
            for x in sorted(found, key=lambda x: (x["start"], -x["end"])):
                if x["start"] >= at:
                    parts += [text[at : x["start"]], f"[{x['kind']}]"]
                at = max(at, x["end"])
            text = "".join(parts) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())
