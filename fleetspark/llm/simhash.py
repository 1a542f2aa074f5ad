"""Near-duplicate text detection using SimHash fingerprints and pigeonhole blocking."""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetspark.llm.components import connected_components, map_to_root
from fleetspark.llm.texts import map_texts
from fleetspark.operators.joins import join_salted
from fleetspark.session import materialize

BITS = 64
BIT_MASKS = np.left_shift(1, np.arange(BITS, dtype=np.int64))
HASH_SEED = 42
# Blocks that close fingerprints must share. One block is too short a join key for a large corpus.
KEY_BLOCKS = 2
HASH_BATCH_SIZE = 2**15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    bucket_limit: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. The search is exact; ``bucket_limit`` only affects performance (see
    ``find_close_pairs``). Fingerprints are deduplicated first, so exact duplicates add no
    comparisons.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never
    truncated. Rows with a null id are dropped, and duplicate ids keep their smallest fingerprint.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    doc_fingerprints, nodes = _fingerprint_documents(
        docs, shingle_words, id_col, text_col
    )
    components = connected_components(
        find_close_pairs(nodes, max_distance, bucket_limit)
    )
    return join_salted(
        doc_fingerprints, map_to_root(nodes, "node", components), ["fingerprint"]
    ).select("doc_id", "fingerprint", F.col("node").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns.

    Groups are defined as in ``near_duplicates``, so rows with a null id are dropped. The ids to
    keep are chosen from distinct fingerprints, so exact duplicates are never joined to each other.
    """
    _, nodes = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    duplicates = connected_components(find_close_pairs(nodes, max_distance))
    roots = nodes.join(duplicates, "node", "left_anti").select(
        F.col("node").alias(id_col)
    )
    return docs.join(roots, docs[id_col] == roots[id_col], "left_semi").dropDuplicates(
        [id_col]
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time,
    and a text with too few words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, partial(_fingerprint_text, shingle_words=shingle_words), "long"
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 128
) -> DataFrame:
    """Return each node pair (``a``, ``b``) within Hamming distance ``max_distance`` exactly once.

    Fingerprints must be distinct. Their bits are split into ``max_distance + KEY_BLOCKS`` blocks. A
    close pair differs in at most ``max_distance`` of them, so it shares a bucket for some
    combination of ``KEY_BLOCKS`` blocks. Each bucket is self-joined and the Hamming distance is
    verified. Buckets with more than ``bucket_limit`` members are instead split again in the same
    way, using the bits that vary within the bucket.
    """
    num_blocks = max_distance + KEY_BLOCKS
    is_oversized = F.col("members") > max(bucket_limit, 2**max_distance)
    diff_bits = F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    join_condition = (
        (F.col("one.bucket") == F.col("other.bucket"))
        & (F.col("one.node") < F.col("other.node"))
        & (F.bit_count(diff_bits) <= max_distance)
        & F.forall("one.must_differ", lambda block: diff_bits.bitwiseAND(block) != 0)
    )
    pending_df = fingerprints.withColumns(
        {
            "bucket": F.lit(0),
            "blocks": F.lit(
                np.array([BIT_MASKS[i::num_blocks].sum() for i in range(num_blocks)])
            ),
            "must_differ": F.array().cast("array<long>"),
        }
    )
    pair_dfs = []
    while not pair_dfs or not pending_df.isEmpty():
        entries = _assign_buckets(pending_df, max_distance)
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        candidate_buckets = (
            entries.groupBy("bucket")
            .agg(F.count("*").alias("members"), varying_bits.alias("varying"))
            .filter("members > 1")
        )
        entries = materialize(entries.join(materialize(candidate_buckets), "bucket"))
        small_buckets = entries.filter(~is_oversized)
        pairs = small_buckets.alias("one").join(
            small_buckets.alias("other"), join_condition
        )
        pair_dfs.append(pairs.selectExpr("one.node AS a", "other.node AS b"))
        pending_df = entries.filter(is_oversized).withColumn(
            "blocks", _split_mask_round_robin(F.col("varying"), num_blocks)
        )
    return reduce(DataFrame.union, pair_dfs)


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints and the distinct ones with their smallest id as ``node``."""
    df = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    df = materialize(
        df.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    return df, materialize(df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one bucket per combination of blocks allowed to differ.

    A pair that differs in fewer blocks collides in several buckets. To avoid duplicates, it counts
    only in the first, where it differs in every chosen block after the leading run 0, 1, ...
    """

    def build_entry(combo_id: int, masked_blocks: tuple[int, ...]) -> Column:
        masks = [F.col("blocks")[block] for block in masked_blocks]
        key = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks, F.col("fingerprint"))
        must_differ = [masks[i] for i, block in enumerate(masked_blocks) if block != i]
        return F.struct(
            F.xxhash64("bucket", F.lit(combo_id), key).alias("bucket"),
            F.concat("must_differ", F.array(*must_differ).cast("array<long>")).alias(
                "must_differ"
            ),
        )

    block_combos = combinations(range(max_distance + KEY_BLOCKS), max_distance)
    entries = F.array(
        *(build_entry(i, blocks) for i, blocks in enumerate(block_combos))
    )
    return fingerprints.select("node", "fingerprint", F.inline(entries))


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_blocks`` masks."""
    set_bits = F.filter(F.lit(BIT_MASKS), lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_block_mask, range(num_blocks)))


def _fingerprint_text(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
