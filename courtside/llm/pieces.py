"""SentencePiece encoding and decoding of texts of any length.

The ids are those of the model's own merges.  A merge never joins two characters
that stand side by side in no piece, so a text can be cut between them without
changing an id.  Long texts are cut there into chunks, which are dealt out and
encoded apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_package

#: Least characters of a chunk that another one follows.
CHUNK = 32_768
SPACE = "▁"


class Vocabulary:
    """A SentencePiece model's encoder, its pieces' bytes and the pairs of characters in them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        # Only a text's first chunk has a space put before it, and cut() does that.
        proto = ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        got, self.texts, self.bytes, self.pairs = self.encoder, {}, {}, set()
        for i in range(got.get_piece_size()):
            piece = got.id_to_piece(i).replace(SPACE, " ")
            if got.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (got.is_control(i) or got.is_unknown(i) or got.is_unused(i)):
                self.texts[i] = piece.encode()
                self.pairs |= {piece[k:k + 2] for k in range(len(piece) - 1)}

    def cut(self, text: str) -> Iterator[str]:
        """The chunks of a text, each but the last of at least ``CHUNK`` characters."""
        text, first = " " + text if text else "", 0
        while len(text) - first > CHUNK:
            last = first + CHUNK
            while last < len(text) and text[last - 1:last + 1] in self.pairs:
                last += 1
            yield text[first:last]
            first = last
        if first < len(text) or not text:
            yield text[first:]

    def encode(self, chunk: str) -> list[int]:
        """Ids of a chunk.  The model reads U+2581 as a space; here it becomes bytes, so that
        the ids give the text back."""
        if SPACE not in chunk:
            return self.encoder.encode(chunk)
        first, *others = chunk.split(SPACE)
        out = self.encoder.encode(first)
        for part in others:
            out += [self.bytes[b] for b in SPACE.encode()] + self.encoder.encode(part)
        return out


_LOADED: dict[int, Vocabulary] = {}


def _load(model: bytes) -> Vocabulary:
    key = hash(model)
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(model)
    return _LOADED[key]


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Rows (doc_id, chunk, ids) of every text's chunks in order; empty texts have no ids.

    Rows with a null id or text are left out.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(model.value)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                for k, chunk in enumerate(vocabulary.cut(text.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], doc.type), pa.array([k]), pa.array([chunk])],
                                                     names=["doc_id", "chunk", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load(model.value)
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = batch.slice(first, 200)
                ids = [vocabulary.encode(text) for text in rows.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "chunk", "ids"])

    # Chunks of one long text go to many tasks; short texts are one chunk and stay where they are.
    long = docs.where(F.length("text") >= CHUNK).mapInArrow(cut, f"doc_id {kind}, chunk long, text string")
    short = docs.where(F.length("text") < CHUNK).select(
        "doc_id", F.lit(0).cast("long").alias("chunk"),
        F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text")).alias("text"))
    return short.union(long.repartition("doc_id", "chunk")).mapInArrow(encode, f"doc_id {kind}, chunk long, ids array<int>")


def decode(model: bytes, ids: list[int]) -> str:
    """The text of a whole document's ids."""
    texts = _load(model).texts
    return b"".join(texts[i] for i in ids)[1:].decode()
