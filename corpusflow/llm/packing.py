"""Sequence packing: fit documents into fixed-length training sequences with little padding."""

import struct
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from corpusflow.llm.differencing import pack_windows
from corpusflow.llm.frames import batched_udf, valid_utf8_or_empty
from corpusflow.llm.token_ids import TextEncoder
from corpusflow.sources.scratch import materialize, materialize_with_metrics

ID_BYTES = 4

_MAX_COPIES_PER_SHARD = 64
_COPIES_PER_BATCH = 4096
_PIECE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``max_length`` tokens.

    Returns one row per piece: the document id, ``start`` (token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (unsigned 32-bit little-endian). Null or empty text
    gives only the EOS token. Duplicate rows are each tokenized separately.
    """
    encode = TextEncoder(tokenizer_path)
    eos_bytes = struct.pack("<I", eos_id)

    def encode_and_split(content: bytes) -> list[tuple]:
        ids = encode(content) + eos_bytes
        chunk_bytes = max_length * ID_BYTES
        chunks = [
            ids[offset : offset + chunk_bytes]
            for offset in range(0, len(ids), chunk_bytes)
        ]
        return [
            (
                chunk_idx * max_length,
                len(chunk) // ID_BYTES,
                len(ids) // ID_BYTES,
                chunk,
            )
            for chunk_idx, chunk in enumerate(chunks)
        ]

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_and_split, texts.cast(pa.binary()).to_pylist()),
            pa.list_(_PIECE_TYPE),
        )

    return_type = "array<struct<start:long,length:long,doc_tokens:long,ids:binary>>"
    tokenized_df = docs.select(
        doc_id,
        batched_udf(tokenize, return_type)(valid_utf8_or_empty(text)).alias("_pieces"),
    )
    return tokenized_df.select(doc_id, inline("_pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pieces_per_shard: int = 4096
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, placing pieces contiguously from offset 0.

    Every ``length`` must be between 1 and ``capacity``. Pieces are hash-partitioned into
    independently packed shards of about ``pieces_per_shard``, so neither a hot source nor a huge
    document causes skew. Heavily duplicated rows are salted first so that they spread out too.
    The result is independent of the input partitioning. Sequence ids are unique but not
    consecutive.
    """
    struct_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    hashed_df = struct_df.withColumn("draw", xxhash64("piece"))
    materialized_df, metrics = materialize_with_metrics(hashed_df, pieces=count("*"))
    num_shards = metrics["pieces"] // pieces_per_shard + 1
    sharded_df = _salt_duplicate_pieces(materialized_df).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = rows.sort_by("draw")["piece"].combine_chunks()
        lengths = shard.field("length").to_pylist()
        order, sequence_ids, offsets = [], [], []
        for sequence_idx, piece_indices in enumerate(pack_windows(lengths, capacity)):
            order += piece_indices
            sequence_ids += [sequence_idx * num_shards + key[0].as_py()] * len(
                piece_indices
            )
            offsets += accumulate(
                (lengths[idx] for idx in piece_indices[:-1]), initial=0
            )
        return pa.table(
            {"piece": shard.take(order), "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([sharded_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and padded ``ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    num_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity) * ID_BYTES
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(
                token_ids, padded_bytes.cast("int"), lit(struct.pack("<I", pad_id))
            ).alias("ids"),
        )
    )


def _salt_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of heavily duplicated pieces. Only those are grouped by ``piece``."""
    counts_df = pieces.groupBy("draw").count()
    hot_keys_df = materialize(
        counts_df.filter(col("count") > _MAX_COPIES_PER_SHARD).select("draw")
    )
    # Explode the copies in blocks so that no single row holds an array of all of them.
    block_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BATCH))
    copy_indices = sequence(
        "block", least(col("block") + _COPIES_PER_BATCH, "count") - 1
    )
    return (
        pieces.join(hot_keys_df, "draw", "left_semi")
        .groupBy("piece")
        .count()
        .withColumn("block", explode(block_starts))
        .repartition("block")
        .withColumn("copy", explode(copy_indices))
        .select("piece", xxhash64("piece", "copy").alias("draw"))
        .unionByName(pieces.join(hot_keys_df, "draw", "left_anti"))
    )
