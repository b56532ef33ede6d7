"""Token counts of texts under a SentencePiece or tokenizers model.

Only lengths leave the tokenizer.  Long texts are cut at boundaries that no
token crosses, so that the pieces of a text have as many tokens as the whole,
and encoding calls get about the same number of bytes each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import table

CALL_BYTES = 1 << 20
MOST_KNOWN = 400_000
_WORD_GAP = re.compile(r" (?<=[^ ▁] )(?=[^ ▁])")


class PieceCounter:
    """Counts tokens with a SentencePiece model.

    The model puts a space mark before every text and writes spaces as the
    same mark.  If no token has that mark after another character, a single
    space between two other characters is a safe boundary: dropping it there
    and encoding both sides apart gives the same tokens.  Where the model does
    more than that (other normalisation, other tokens) texts stay whole.
    Pieces met before are looked up; the table of them has a fixed size.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        form = proto.normalizer_spec
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.splits = (
            form.name == "identity" and form.add_dummy_prefix and form.escape_whitespaces
            and not form.remove_extra_whitespaces and not form.precompiled_charsmap
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any("▁" in p.piece.lstrip("▁") for p in proto.pieces)
        )
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        if not self.splits:
            return [text]
        if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return _WORD_GAP.split(text)
        return text.split(" ")

    def counts(self, pieces: list[str]) -> list[int]:
        known = self.known
        new = [p for p in dict.fromkeys(pieces) if p not in known]
        found = dict(zip(new, map(len, self.encoder.encode(new, num_threads=1)), strict=True))
        if len(known) + len(new) <= MOST_KNOWN:
            known.update(found)
            return [known[p] for p in pieces]
        return [known[p] if p in known else found[p] for p in pieces]


class JsonCounter:
    """Counts tokens with a tokenizers file; texts stay whole."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(model.decode())
        self.encoder.no_truncation()
        self.encoder.no_padding()

    def pieces(self, text: str) -> list[str]:
        return [text]

    def counts(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.encoder.encode_batch(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _counter(kind: str, model: bytes) -> PieceCounter | JsonCounter:
    return JsonCounter(model) if kind == "json" else PieceCounter(model)


def _count(kind: str, model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(kind, model.value)
        for batch in batches:
            totals = np.zeros(len(batch), np.int64)
            held, rows, size = [], [], 0

            def flush() -> None:
                np.add.at(totals, np.repeat(rows, [len(h) for h in held]), counter.counts([p for h in held for p in h]))

            for row, text in enumerate(batch["text"]):
                pieces = counter.pieces(text.as_py())
                for at in range(0, len(pieces), CALL_BYTES // 8):
                    held.append(pieces[at : at + CALL_BYTES // 8])
                    rows.append(row)
                    size += sum(map(len, held[-1]))
                    if size >= CALL_BYTES:
                        flush()
                        held, rows, size = [], [], 0
            if held:
                flush()
            yield pa.record_batch([batch["rest"], batch["n_bytes"], pa.array(totals)], names=["rest", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_bytes`` (UTF-8) and
    ``n_tokens`` (no begin, end or added special tokens).

    ``model_path`` ends in .model (SentencePiece) or .json (tokenizers) and is
    read where the job starts.  Columns of ``docs`` named like the results are
    replaced.  Null and empty texts count as empty: 0 bytes and 0 tokens.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = "json" if model_path.endswith(".json") else "model"
    others = [c for c in docs.columns if c not in (text_column, "n_bytes", "n_tokens")]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    out = rows.mapInArrow(_count(kind, model), f"rest {rows.schema['rest'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return out.select(*[F.col(f"rest.`{c}`") for c in others], "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
