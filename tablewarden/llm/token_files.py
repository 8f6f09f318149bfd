"""Storage for a tokenised corpus: one id stream in ascending ``doc_id`` order, in patched frame-of-reference blocks.

pages/          one file per shard (a ``doc_id`` range). Parquet is only a container for the pages, so the format
                works with any file system and Spark's commit protocol. A page holds whole documents: their ids
                and lengths, the ``pfor`` blocks of their tokens, and the index of block offsets.
manifest.json   the start offset of each shard in the stream. It is written last.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.documents import (
    split_batches,
    read_table,
    chunk_ranges_by_size,
    prepare_texts,
)
from tablewarden.llm.pfor import BLOCK_SIZE, decode, encode
from tablewarden.llm.tokens import TOKEN_ID_DTYPE, Encoder, to_binary_array
from tablewarden.operators.tasks import Batches, map_batches
from tablewarden.session import generate_output_path
from tablewarden.sources.folders import Folder

PAGE_TOKENS = 1 << 16

_MANIFEST_FILE = "manifest.json"
_PAGE_SCHEMA = """shard int, tokens_before bigint, n_tokens bigint,
    doc_ids array<bigint>, doc_tokens array<bigint>, block_starts array<bigint>, blocks binary"""
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def token_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents' token files, read them back, and return each document's offset, length and checksum."""
    token_files = write_token_files(
        read_table(spark, source),
        target or generate_output_path(spark),
        tokenizer,
        end_id,
    )
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    percentile: float = 90,
) -> TokenFiles:
    """Tokenise each text, append ``end_id``, and write the stream to a new directory at ``path``.

    Each block is packed at the bit width that fits ``percentile`` percent of its values. A null or empty text encodes
    to just ``end_id``. Null document ids sort first, and rows with the same id are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    texts_df = prepare_texts(docs).selectExpr("*", "xxhash64(text) AS tie")
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encode_pages = partial(
        _encode_pages, encoder=Encoder(spark, end_id, tokenizer), percentile=percentile
    )
    map_batches(sorted_df.drop("tie"), encode_pages, _PAGE_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/pages")

    shard_sizes = dict(
        _read_pages(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_bounds = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)),
        initial=0,
    )
    Folder(spark, path).create_text(
        _MANIFEST_FILE,
        json.dumps({"end_id": end_id, "shard_bounds": list(shard_bounds)}),
    )
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for ``write_token_files`` output. Token ids are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        self._shard_bounds: list[int] = json.loads(
            Folder(spark, path).read_text(_MANIFEST_FILE)
        )["shard_bounds"]
        self.n_tokens = self._shard_bounds[-1]
        self.pages = _read_pages(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""
        decode_documents = partial(_decode_documents, shard_bounds=self._shard_bounds)
        return map_batches(
            self.pages,
            decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only the blocks needed."""
        shard_bounds = self._shard_bounds
        first_shard, last_shard = (
            bisect_right(shard_bounds, max(offset, 0)) - 1 for offset in (start, stop)
        )
        overlapping_pages = self.pages.filter(
            f"""shard BETWEEN {first_shard} AND {last_shard}
            AND (shard > {first_shard} OR tokens_before + n_tokens > {start - shard_bounds[first_shard]})
            AND (shard < {last_shard} OR tokens_before < {stop - shard_bounds[last_shard]})"""
        )
        decode_range = partial(
            _decode_token_range, shard_bounds=shard_bounds, start=start, stop=stop
        )
        return map_batches(overlapping_pages, decode_range, "start bigint, ids binary")


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PAGE_SCHEMA).parquet(f"{path}/pages")


def _encode_pages(batches: Batches, encoder: Encoder, percentile: float) -> Batches:
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    tokens_written = 0
    for batch in split_batches(batches):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        for start, stop in chunk_ranges_by_size(doc_lengths, PAGE_TOKENS):
            blocks, block_starts = encode(
                token_ids[doc_offsets[start] : doc_offsets[stop]], percentile
            )
            page = {
                "shard": shard,
                "tokens_before": [tokens_written + doc_offsets[start]],
                "n_tokens": [doc_offsets[stop] - doc_offsets[start]],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, stop - start], batch["doc_id"][start:stop]
                ),
                "doc_tokens": [doc_lengths[start:stop]],
                "block_starts": [block_starts],
                "blocks": [blocks.tobytes()],
            }
            yield pa.record_batch(page)
        tokens_written += len(token_ids)


def _decode_documents(batches: Batches, shard_bounds: list[int]) -> Batches:
    for page in (page for batch in batches for page in batch.to_struct_array()):
        doc_lengths = page["doc_tokens"].values.to_numpy()
        doc_offsets = np.append(0, np.cumsum(doc_lengths))
        documents = {
            "doc_id": page["doc_ids"].values,
            "start": _get_page_offset(page, shard_bounds) + doc_offsets[:-1],
            "n_tokens": doc_lengths,
            "ids": to_binary_array(_decode_page(page, 0, doc_offsets[-1]), doc_offsets),
        }
        yield pa.record_batch(documents)


def _decode_token_range(
    batches: Batches, shard_bounds: list[int], start: int, stop: int
) -> Batches:
    for page in (page for batch in batches for page in batch.to_struct_array()):
        page_offset = _get_page_offset(page, shard_bounds)
        local_start = max(start - page_offset, 0)
        local_stop = min(stop - page_offset, page["n_tokens"].as_py())
        if local_start < local_stop:
            yield pa.record_batch(
                {
                    "start": [page_offset + local_start],
                    "ids": [_decode_page(page, local_start, local_stop).tobytes()],
                }
            )


def _get_page_offset(page: pa.StructScalar, shard_bounds: list[int]) -> int:
    return shard_bounds[page["shard"].as_py()] + page["tokens_before"].as_py()


def _decode_page(page: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    """Decode the tokens in the page-relative range ``[start, stop)``."""
    block_starts = page["block_starts"].values.to_numpy()[
        start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 1
    ]
    token_ids = decode(
        np.frombuffer(page["blocks"].as_buffer(), np.uint8), block_starts
    )
    return token_ids[start % BLOCK_SIZE :][: stop - start].astype(
        TOKEN_ID_DTYPE, copy=False
    )
