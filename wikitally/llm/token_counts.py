"""Count the tokens of texts with a whole-token shortcut.

Before any text is read, every vocabulary string is encoded on its own; those that come out as one
token, their own, count 1 wherever they stand as a word.  Only other words are merged.
"""

from __future__ import annotations

import copy
import functools

import pyarrow as pa
from pyspark.sql import DataFrame

from wikitally.llm.bpe import PieceCache
from wikitally.llm.common import map_batches


class TokenCounter:
    def __init__(self, path: str):
        self.pieces = PieceCache(path, len)
        self.whole = self.prove_whole()

    def prove_whole(self) -> frozenset[str]:
        """Words that encode as exactly one token when a space stands before them."""
        tokenizer = self.pieces.tokenizer
        ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
        strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        spaced = [(i, s) for i, s in zip(ids, strings, strict=True) if s[:1] == " " and " " not in s[1:]]
        alone = tokenizer.encode_batch([s for _, s in spaced], add_special_tokens=False)
        return frozenset(s[1:] for (i, s), e in zip(spaced, alone, strict=True) if e.ids == [i])

    def fresh(self) -> TokenCounter:
        """The same counter without the pieces remembered so far."""
        other = copy.copy(self)
        other.pieces = self.pieces.fresh()
        return other

    def count(self, text: str) -> int:
        known = self.pieces.known
        if len(known) < len(self.whole):
            known.update(dict.fromkeys(self.whole, 1))
        return sum(self.pieces.values(text))


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """Kept for all tasks of a worker process; each task remembers its own pieces."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, n_bytes (UTF-8) and n_tokens of every whole text; 0 for null texts.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, readable on every executor.
    """
    rows = docs.select(*keep, docs[text].cast("string").alias("_counted_text"))

    def prepare():
        counter = _counter(tokenizer_path).fresh()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())], [*keep, "n_bytes", "n_tokens"])
        return work

    schema = rows.drop("_counted_text").schema.add("n_bytes", "long").add("n_tokens", "long")
    return map_batches(rows, prepare, schema)
