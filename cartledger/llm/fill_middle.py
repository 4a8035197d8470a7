"""Rearranges documents so that a model learns to fill in the middle of a text.

A document is cut at two word boundaries drawn from its id. The middle moves to the end,
and markers tell the parts apart: prefix, suffix, middle (psm) or suffix, prefix, middle
(spm). The draws depend on the seed and doc_id alone, so a run can be repeated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.llm.boundary_set import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_P, _S, _M = _MARKERS


def unit_boundaries(text: bytes) -> np.ndarray:
    """Byte positions around the units of a UTF-8 text, its start and end included.

    A unit is a word with the white space before it; white space at the end is one too.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.concatenate([[0], ends, [len(data)]]) if len(data) else np.zeros(1, np.int64)


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero(np.frombuffer(text, dtype=np.int8) < -64))


def _draws(seed: int, doc_id: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text), of those ``percent_spm`` as spm.

    Returns one row per document: doc_id, n_units, form (plain, psm or spm), prefix_chars
    and middle_chars (NULL if plain) and the new text. Empty texts and texts that hold a
    marker stay plain. A NULL text equals an empty one; documents without an id are drawn
    alike; repeated rows give repeated results; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rearrange(batches):
        for batch in batches:
            units, forms, prefixes, middles, texts = [], [], [], [], []
            for doc_id, value in zip(batch.column("doc_id"), batch.column("text")):
                text = value.as_buffer().to_pybytes()
                boundaries = BoundarySet(unit_boundaries(text))
                n = len(boundaries) - 1
                first, second, chosen, order = _draws(seed, doc_id.as_py())
                units.append(n)
                if not text or chosen % 100 >= percent or any(m in text for m in _MARKERS):
                    forms.append("plain")
                    prefixes.append(None)
                    middles.append(None)
                    texts.append(text)
                    continue
                start, end = (boundaries.select(k) for k in sorted((first % (n + 1), second % (n + 1))))
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                forms.append("spm" if order % 100 < percent_spm else "psm")
                prefixes.append(_characters(prefix))
                middles.append(_characters(middle))
                head = _S + suffix + _P + prefix if forms[-1] == "spm" else _P + prefix + _S + suffix
                texts.append(head + _M + middle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                 pa.array(texts, pa.binary())],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"])

    # Texts travel as bytes: they are cut, not read, on the way.
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(
        rearrange, f"doc_id {id_type}, n_units bigint, form string, prefix_chars bigint, "
                   "middle_chars bigint, text binary").withColumn("text", F.col("text").cast("string"))


def original_text(text: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its result and form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    head, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)
    mark = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    first = F.call_function("substring_index", head, mark, F.lit(1)).substr(F.lit(4), F.length(head))
    second = F.call_function("substring_index", head, mark, F.lit(-1))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(text))
