"""Token ids of a corpus as Parquet files that allow selective reads.

Each row is a document with its id, its number of tokens and its token ids as a
list column. Documents lie in ascending order of their id over all files. The ids
are dictionary-encoded (about two bytes each), the document columns
delta-encoded; small pages with an index and row groups of a fixed size let a
reader fetch single documents, or only the counts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlytics.llm import common
from sessionlytics.llm.bpe import LOOSE, PieceEncoder, gathered, list_array, read_tokenizer
from sessionlytics.sources.workdir import new_run_dir

# Id appended to each document.
END_ID = 0
# Parquet writer settings: format version 2 for delta encoding, row groups of
# 64 MB, pages of 256 kB.
FILE_LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

# Pieces of text that the tokenizer encodes as one.
JOINED_PIECES = 1024

_encoders: dict[int, PieceEncoder] = {}


def _token_sizes(tokenizer_json: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level vocabulary stands for."""
    spec = json.loads(tokenizer_json)
    sizes = {i: len(token) for token, i in spec["model"]["vocab"].items()}
    sizes |= {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])


def _joined_encoder(tokenizer: Tokenizer, sizes: np.ndarray):
    """Function that gives the ids of an array of pieces, joined, and their number in each.

    Pieces that start with their only outer space have the same tokens side by side as
    alone. So many are encoded as one text, and the sizes of the tokens tell where each ends.
    """

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def run(new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        loose = pc.match_substring_regex(new, LOOSE)
        spaced, others = new.filter(pc.invert(loose)), new.filter(loose)
        ids, counts = [], []
        starts = range(0, len(spaced), JOINED_PIECES)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, len(spaced)], pa.int32()), spaced), "")
        for start, text in zip(starts, texts, strict=True):
            some = spaced.slice(start, JOINED_PIECES)
            (found,) = encode([text.as_py()])
            ends, token_ends = np.cumsum(pc.binary_length(some).to_numpy()), np.r_[0, np.cumsum(sizes[found])]
            last = np.searchsorted(token_ends, ends)
            if token_ends[-1] == ends[-1] and (token_ends[last] == ends).all():
                ids.append(found)
                counts.append(np.diff(last, prepend=0))
            else:  # the vocabulary changes texts or joins words
                alone = encode(some.to_pylist())
                ids += alone
                counts.append([len(x) for x in alone])
        for start in range(0, len(others), JOINED_PIECES):
            alone = encode(others.slice(start, JOINED_PIECES).to_pylist())
            ids += alone
            counts.append([len(x) for x in alone])
        is_loose = loose.to_numpy(zero_copy_only=False)
        order = np.empty(len(new), np.int64)
        order[np.r_[np.flatnonzero(~is_loose), np.flatnonzero(is_loose)]] = np.arange(len(new))
        joined, lengths = np.concatenate(ids), np.concatenate(counts).astype(np.int64)
        return gathered(joined, (np.cumsum(lengths) - lengths)[order], lengths[order]), lengths[order]

    return run


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary; it keeps what it has encoded."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        # Spark runs a worker on each core, so threads of the library would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _encoders.clear()
        _encoders[key] = PieceEncoder(_joined_encoder(tokenizer, _token_sizes(tokenizer_json)))
    return _encoders[key]


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            ids, counts = encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts + 1), list_array(ids, counts + 1)], ["doc_id", "n_tokens", "tokens"]
            )

    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode each document's text and write the files to the new folder ``path``.

    Null and empty texts have only the end id. Null ids come first. Rows with the
    same id are ordered by their text's hash, and so are spread over files if they
    are many.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("h"))
        .repartitionByRange("doc_id", "h")
        .sortWithinPartitions("doc_id", "h")
        .select("doc_id", "text")
        .mapInArrow(_encode(shared), f"doc_id {kind}, n_tokens long, tokens array<int>")
        .write.options(**FILE_LAYOUT)
        .parquet(path)
    )


def read_token_positions(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """``doc_id``, ``n_tokens`` and further ``columns`` made from each row of the
    files, with ``start``: the number of token ids before the
    document in the whole corpus. Sums within a file need only that file's rows,
    and those over files one row a file.
    """
    stored = spark.read.parquet(path)
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = stored.select(
        "doc_id", "n_tokens", *[c.alias(name) for name, c in columns.items()],
        number.alias("file"), F.col("_metadata.row_index").alias("row")
    )
    files = stored.groupBy(number.alias("of")).agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("of", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("within", within).join(files, F.col("file") == F.col("of")).withColumn(
        "start", F.col("before") + F.col("within")
    ).drop("file", "row", "of", "before", "within")


def ids_crc32(tokens: Column) -> Column:
    """Crc32 of each row's ids as little-endian unsigned 32-bit integers."""

    def run(rows: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(row.values.to_numpy(zero_copy_only=False).astype("<u4")) for row in rows], pa.int64())

    return F.arrow_udf(run, "long")(tokens)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table's token files and describe each document from
    them: ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    path = new_run_dir(spark, "token-files")
    write_token_files(common.documents(spark, tables_dir), read_tokenizer(), path)
    rows = read_token_positions(spark, path, ids_crc32=ids_crc32(F.col("tokens")))
    return rows.select("doc_id", "start", "n_tokens", "ids_crc32")
