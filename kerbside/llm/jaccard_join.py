"""An exact Jaccard self-join on word shingles that shares computation between similar sets.

It is a prefix-filter join with both skipping techniques of Wang, Qin, Lin, Zhang and Chang (2017):

1. Shingles are counted over the whole corpus and ordered rarest first. Sets with too many shingles
   that occur in no other document are pruned. Identical sets are deduplicated.
2. Similar sets are grouped by a blocking key (`kin`) into size-bounded groups called families. Each
   is delta-encoded as a reference set (`leader`) and each member's difference from it.
3. The posting lists of the prefix shingles are split into blocks by set size, sorted by position. A
   probe reads the head of a block and skips the rest. This yields candidate pairs of families.
4. For each pair, only the leader's overlaps are computed in full. Every other member's overlaps are
   derived from those and its delta.

Long posting lists are compared in tiles and large families are split, which bounds task size.

When only connected components are needed, a large group is first linked through one hub family.
Sets in a resulting component (`crowd`) are compared with all sets outside it, but not each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import arrays, exchange, links
from kerbside.llm.batches import replicate_to_tiles, map_groups, scale_capacity
from kerbside.llm.lookups import join_lookup, with_group_aggregates
from kerbside.llm.words import split_words
from kerbside.llm.workspace import Workspace, stage
from kerbside.operators.skew import HotKeys

# A token packs a shingle's frequency level in the bits above its hash, so tokens sort rarest first.
_HASH_BITS = 56
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Token budget per family, and a per-member overhead so that it also bounds the member count.
_FAMILY_TOKENS, _MEMBER_TOKENS = 2**18, 512
# Up to this many families, comparing all pairs is cheaper than linking through a hub first.
_FEW_FAMILIES = 16
_ENTRIES_PER_PART = 4_096
_PAIRS_PER_BATCH = 2**20
_COLUMNS_PER_BATCH = 4_096

_MEMBER_DTYPE = np.dtype(
    [("node", links.NODE_DTYPE), ("copies", "<i8"), ("size", "<i8")]
)
_DELTA_DTYPE = np.dtype([("token", "<i8"), ("member", "<i4"), ("sign", "i1")])
_SERIALIZED_FAMILY_TYPE = pa.struct(
    dict.fromkeys(["members", "leader", "changes"], pa.binary())
)
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, node binary, kin long, tokens binary, text_hash long"
)
_FAMILIES_SCHEMA = (
    "family long, crowd long, n_members long, "
    "sets struct<members: binary, leader: binary, changes: binary>, "
    "entries array<struct<token: long, size: long, position: long>>"
)


@dataclass(frozen=True)
class _JaccardThreshold:
    """Sets match if `whole` * intersection >= `share` * union. Uses only integer arithmetic."""

    share: int
    whole: int

    def overlap_with_any(self, size: np.ndarray) -> np.ndarray:
        return -(-self.share * size // self.whole)

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.share * (size + other_size) // (self.share + self.whole))

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return overlap * (self.share + self.whole) // self.share - size


def link_similar(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link all (`doc_id`, `text`) rows whose shingle sets have a Jaccard index >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component, including its own) and `n_links` (how many other rows it links to directly).

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle is
    one shingle. A text that is null or has no words matches nothing. Duplicate rows count as copies
    of each other. A null id is linked like any other, but is never used as a component id.
    """
    components = _find_components(documents, shingle_words, threshold, count_links=True)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each `link_similar` component.

    Rows with the same id and text are deduplicated, even if the text has no words. Links are not
    counted, so the cost for a group of near-duplicates is linear in its size rather than quadratic.
    """
    dedup_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    components = _find_components(
        documents, shingle_words, threshold, count_links=False
    )
    components = components.withColumn("identity", dedup_key)
    empty_text_key = F.when(F.col("component").isNull(), F.col("identity"))
    keys_to_keep = components.groupBy("component", empty_text_key).agg(
        F.min("identity").alias("identity")
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
    )
    deduplicated = rows.select("row", dedup_key.alias("identity")).dropDuplicates(
        ["identity"]
    )
    return deduplicated.join(keys_to_keep, "identity").select("row.*")


def _find_components(
    documents: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    rule = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("string"),
    )
    sets = exchange.with_frequencies(
        texts,
        exchange.count_buckets(texts, _TEXT_BYTES_PER_BUCKET),
        partial(_count_shingles, shingle_words),
        partial(_build_ordered_sets, shingle_words, rule),
        _SETS_SCHEMA,
    )
    sets = stage(sets)
    with Workspace(documents.sparkSession) as workspace:
        members = workspace.stage(_deduplicate_sets(sets))
        hub_links = None if count_links else _find_hub_links(members, rule, workspace)
        if hub_links is not None:
            members = workspace.stage(
                _regroup_large_components(
                    members, links.find_component_roots(hub_links, workspace)
                )
            )
        families = workspace.stage(_group_into_families(members, rule))
        verified_links = _links(
            families, workspace.stage(_find_candidate_pairs(families, rule)), rule
        )
        verified_links = (
            verified_links if hub_links is None else verified_links.union(hub_links)
        )
        components = links.with_components(
            sets.drop("kin", "tokens"), "doc_id", verified_links
        )
    return components if count_links else components.drop("n_links")


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes and all distinct (text index, hash index) pairs."""
    words, offsets = split_words(texts)
    text_idx = arrays.parent_indices(offsets)
    remaining = offsets[1:][text_idx] - np.arange(len(words))
    hashes = words.copy()
    for shift in range(1, width):
        np.copyto(
            hashes[:-shift],
            hashes[:-shift] * arrays.GOLDEN_RATIO_64 + words[shift:],
            where=remaining[:-shift] > shift,
        )
    is_shingle = (remaining >= width) | arrays.run_start_mask(text_idx)
    keys, key_idx = arrays.factorise(arrays.mix64(hashes[is_shingle]))
    pairs = arrays.distinct(text_idx[is_shingle] << 32 | key_idx)
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(width: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, _, key_idx = _hash_shingles(block["text"], width)
    return keys, np.bincount(key_idx)


def _build_ordered_sets(
    width: int, rule: _JaccardThreshold, block: pa.RecordBatch, levels: np.ndarray
) -> pa.Table:
    """Return each text's set size and digest, plus its sorted shared tokens if it can match."""
    keys, text_idx, key_idx = _hash_shingles(block["text"], width)
    sizes = np.bincount(text_idx, minlength=len(block))
    digest_halves = [
        arrays.sums(half[key_idx], arrays.lengths_to_offsets(sizes))
        for half in (keys, arrays.mix64(keys))
    ]
    nodes = arrays.to_binary_array(
        np.column_stack(digest_halves).view(links.NODE_DTYPE).ravel()
    )

    is_shared = levels[key_idx] > 0
    counts = np.bincount(text_idx[is_shared], minlength=len(block))
    counts[counts < rule.overlap_with_any(sizes)] = 0
    mask = is_shared & (counts > 0)[text_idx]
    packed = np.sort(
        text_idx[mask] << 40
        | levels[key_idx[mask]].astype(np.int64) << 32
        | key_idx[mask]
    )
    hashes = (keys[packed & 0xFFFFFFFF] >> 64 - _HASH_BITS).view(np.int64)
    tokens = (packed >> 32 & 0xFF) << _HASH_BITS | hashes
    offsets = arrays.lengths_to_offsets(counts)

    # Block on the first token at the median frequency level, which near-duplicates usually share.
    blocking_keys = np.zeros(len(block), np.int64)
    medians = packed[(offsets[:-1] + counts // 2)[counts > 0]]
    blocking_keys[counts > 0] = tokens[np.searchsorted(packed, medians >> 32 << 32)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "node": nodes.take(pa.array(np.arange(len(block)), mask=sizes == 0)),
            "kin": pa.array(blocking_keys, mask=counts == 0),
            "tokens": arrays.to_binary_array(tokens, offsets),
            "text_hash": block["text_hash"],
        }
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that can match, adding a `copies` count and a null `crowd` column."""
    first_values = (
        F.first(name).alias(name) for name in ("n_shingles", "kin", "tokens")
    )
    linkable = sets.filter(F.col("kin").isNotNull()).groupBy("node")
    members = linkable.agg(F.count("*").alias("copies"), *first_values)
    return members.withColumn("crowd", F.lit(None).cast("long"))


def _parts(members: DataFrame) -> Column:
    """Return an aggregate expression for the number of families needed to hold a group."""
    weight = F.sum(F.col("n_shingles") + _MEMBER_TOKENS)
    return F.ceil(weight / scale_capacity(members.sparkSession, _FAMILY_TOKENS)).alias(
        "parts"
    )


def _find_hub_links(
    members: DataFrame, rule: _JaccardThreshold, workspace: Workspace
) -> DataFrame | None:
    """Return a subset of the links in large groups, or None if there are no large groups.

    Each family is compared only with itself and its hub, the lowest family id in its posting lists.
    """
    large_groups = (
        members.groupBy("kin")
        .agg(_parts(members))
        .filter(F.col("parts") > _FEW_FAMILIES)
    )
    if large_groups.isEmpty():
        return None
    families = workspace.stage(
        _group_into_families(
            join_lookup(members, workspace.stage(large_groups), "kin", "semi"), rule
        )
    )
    entries = families.select(
        "family", F.explode(F.array_distinct("entries.token")).alias("token")
    )
    entries_with_hub = with_group_aggregates(
        entries, "token", F.min("family").alias("hub")
    )
    hubs = entries_with_hub.groupBy("family").agg(F.min("hub").alias("hub"))
    pairs = hubs.select(F.explode(F.array_distinct(F.array("hub", "family"))), "family")
    return workspace.stage(
        _links(families, workspace.stage(pairs.toDF("a", "b")), rule)
    )


def _regroup_large_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Give each component too large for one family a `crowd` id, and use it as the blocking key."""
    members_with_root = roots.join(members.select("node", "n_shingles"), "node")
    large_components = with_group_aggregates(
        members_with_root, "root", _parts(members)
    ).filter(F.col("parts") > 1)
    component_ids = large_components.select("node", F.xxhash64("root").alias("crowd"))
    labelled = members.drop("crowd").join(component_ids, "node", "left")
    return labelled.withColumn("kin", F.coalesce("crowd", "kin"))


def _group_into_families(members: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    members = with_group_aggregates(members, "kin", _parts(members))
    members = members.withColumn(
        "family", F.xxhash64("kin", F.pmod(F.xxhash64("node"), "parts"))
    )
    return map_groups(
        members,
        "family",
        partial(_build_families, rule),
        _FAMILIES_SCHEMA,
        256,
        ["node"],
    )


def _build_families(
    rule: _JaccardThreshold, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    members = np.empty(len(rows), _MEMBER_DTYPE)
    members["node"] = arrays.to_byte_buffer(rows["node"])[0].view(links.NODE_DTYPE)
    members["copies"], members["size"] = rows["copies"], rows["n_shingles"]
    data, offsets = arrays.to_byte_buffer(rows["tokens"])
    tokens, offsets, family_ids = (
        data.view(np.int64),
        offsets // 8,
        rows["family"].to_numpy(),
    )
    family_offsets = arrays.run_offsets(family_ids)
    families = [
        _Family.of(
            members[start:end],
            tokens[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        for start, end in zip(family_offsets[:-1], family_offsets[1:], strict=True)
    ]
    yield pa.record_batch(
        {
            "family": family_ids[family_offsets[:-1]],
            "crowd": rows["crowd"].take(family_offsets[:-1]),
            "n_members": np.diff(family_offsets),
            "sets": pa.array(
                [family.stored() for family in families], _SERIALIZED_FAMILY_TYPE
            ),
            "entries": _prefix_entries(
                rule, family_offsets, members["size"], tokens, offsets
            ),
        }
    )


def _prefix_entries(
    rule: _JaccardThreshold,
    family_offsets: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return each family's prefix tokens, with the earliest position of each per set size."""
    lengths = np.diff(offsets) - rule.overlap_with_any(sizes) + 1
    member_idx = arrays.parent_indices(arrays.lengths_to_offsets(lengths))
    token_idx = arrays.ranges(offsets[:-1], lengths)
    # Shingles unique to one set are not stored, but still occupy the first positions.
    position = sizes[member_idx] - (offsets[member_idx + 1] - token_idx)
    entries = np.stack(
        [
            arrays.parent_indices(family_offsets)[member_idx],
            tokens[token_idx],
            sizes[member_idx],
            position,
        ]
    )
    entries = entries[:, np.lexsort(entries[::-1])]
    is_run_start = np.any(
        [arrays.run_start_mask(column) for column in entries[:3]], axis=0
    )
    family, token, size, position = np.ascontiguousarray(entries[:, is_run_start])
    postings = arrays.to_struct_array(token=token, size=size, position=position)
    return arrays.to_list_array(
        postings, np.searchsorted(family, np.arange(len(family_offsets)))
    )


class _Family(NamedTuple):
    """Delta-encoded sets: the leader's tokens, and those each member adds (+1) or removes (-1)."""

    members: np.ndarray
    leader: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(
        cls, members: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> "_Family":
        if len(members) == 1:
            return cls(members, tokens, np.empty(0, _DELTA_DTYPE))
        member_idx, (_, inverse) = arrays.parent_indices(offsets), arrays.factorise(
            tokens
        )
        # The leader is the medoid: the member with the smallest total difference from the others.
        leader_idx = np.argmax(
            arrays.sums(2 * np.bincount(inverse)[inverse] - len(members), offsets)
        )
        leader = tokens[offsets[leader_idx] : offsets[leader_idx + 1]]
        in_leader = _contains(leader, tokens)
        missing = np.ones((len(members), len(leader)), bool)
        missing[member_idx[in_leader], np.searchsorted(leader, tokens[in_leader])] = (
            False
        )
        missing_rows, missing_cols = np.nonzero(missing)
        changes = np.empty(
            len(missing_rows) + np.count_nonzero(~in_leader), _DELTA_DTYPE
        )
        changes["token"] = np.concatenate([leader[missing_cols], tokens[~in_leader]])
        changes["member"] = np.concatenate([missing_rows, member_idx[~in_leader]])
        changes["sign"] = np.where(np.arange(len(changes)) < len(missing_rows), -1, 1)
        return cls(members, leader, changes[np.argsort(changes["token"])])

    @classmethod
    def load(cls, serialized: pa.StructScalar) -> "_Family":
        return cls(
            *map(
                np.frombuffer,
                serialized.as_py().values(),
                (_MEMBER_DTYPE, np.int64, _DELTA_DTYPE),
            )
        )

    def stored(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in self._asdict().items()}

    def gains_on(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `tokens`, minus the leader's overlap."""
        deltas = self.changes[_contains(tokens, self.changes["token"])]
        return np.bincount(deltas["member"], deltas["sign"], len(self.members))

    def change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        deltas = self.changes[_contains(tokens, self.changes["token"])]
        matrix = np.zeros((len(self.members), len(tokens)), np.float32)
        matrix[deltas["member"], np.searchsorted(tokens, deltas["token"])] = deltas[
            "sign"
        ]
        return matrix

    def overlaps(self, other: "_Family") -> np.ndarray:
        """Return the pairwise intersection sizes between the members of the two families."""
        base_overlap = np.count_nonzero(_contains(self.leader, other.leader))
        leader_overlaps = base_overlap + other.gains_on(self.leader)
        overlap_matrix = np.add.outer(
            self.gains_on(other.leader), leader_overlaps, dtype=np.float64
        )
        delta_tokens = arrays.distinct(self.changes["token"])
        delta_tokens = delta_tokens[_contains(other.changes["token"], delta_tokens)]
        for start in range(0, len(delta_tokens), _COLUMNS_PER_BATCH):
            token_batch = delta_tokens[start : start + _COLUMNS_PER_BATCH]
            overlap_matrix += (
                self.change_matrix(token_batch) @ other.change_matrix(token_batch).T
            )
        return overlap_matrix


def _contains(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, queries, "right") > np.searchsorted(
        sorted_values, queries
    )


def _find_candidate_pairs(families: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Return the family pairs (`a`, `b`), including self-pairs, that may contain a new link."""
    entries = families.select("family", "crowd", F.inline("entries"))
    capacity = scale_capacity(families.sparkSession, _ENTRIES_PER_PART)
    # Known components may still link to each other, so a list spanning several is compared in full.
    connected_count = F.when(
        F.min("crowd") == F.max("crowd"), F.count("crowd")
    ).otherwise(0)
    token_stats = entries.groupBy("token").agg(
        F.ceil((F.count("*") - connected_count) / capacity).alias("parts"),
        F.ceil(connected_count / capacity).alias("crowd_parts"),
        (F.min("family") < F.max("family")).alias("mixed"),
    )
    parts = F.col("parts")
    connected_parts = F.col("crowd_parts")
    entries = join_lookup(
        entries, token_stats.filter(F.col("mixed") & (parts > 0)), "token"
    )
    is_connected = F.col("crowd").isNotNull() & (connected_parts > 0)
    tiled = replicate_to_tiles(
        entries, parts, "family", is_connected, connected_parts
    ).select(
        F.xxhash64("token", "tile").alias("list"), "side", "size", "position", "family"
    )
    candidates = map_groups(
        tiled,
        "list",
        partial(_probe_prefix_index, rule),
        "a long, b long",
        100_000,
        ["side", "size", "position"],
    )
    self_candidates = families.filter(
        (F.col("n_members") > 1) & F.col("crowd").isNull()
    )
    return candidates.union(self_candidates.select("family", "family")).distinct()


def _probe_prefix_index(
    rule: _JaccardThreshold, entries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """For each entry, probe the blocks of equal or smaller sets in its posting list."""
    list_ids, side, size, position, family = (
        column.to_numpy() for column in entries.columns
    )
    list_ids = 3 * np.cumsum(arrays.run_start_mask(list_ids))
    stride = size.max() + 1
    entry_block_keys = (list_ids + side) * stride + size
    block_offsets = arrays.run_offsets(entry_block_keys)
    block_keys = entry_block_keys[block_offsets[:-1]]
    entry_keys = arrays.parent_indices(block_offsets) * stride + position
    family_ids, family = np.unique(family, return_inverse=True)

    target_base = (list_ids - side) * stride
    max_size = np.minimum(size, rule.largest_partner(size, size - position))
    first_block = np.searchsorted(block_keys, target_base + rule.overlap_with_any(size))
    n_blocks = np.maximum(
        np.searchsorted(block_keys, target_base + max_size, "right") - first_block, 0
    )
    for span in arrays.slice_by_weight(n_blocks, _PAIRS_PER_BATCH):
        probe = np.repeat(np.arange(span.start, span.stop), n_blocks[span])
        block = arrays.ranges(first_block[span], n_blocks[span])
        block_start = block_offsets[block]
        # Positional filter: skip the rest of a block once too few tokens remain for a match.
        max_position = size[block_start] - rule.overlap(size[block_start], size[probe])
        n_entries = (
            np.searchsorted(entry_keys, block * stride + max_position, "right")
            - block_start
        )
        for chunk in arrays.slice_by_weight(n_entries, _PAIRS_PER_BATCH):
            a = np.repeat(family[probe[chunk]], n_entries[chunk])
            b = family[arrays.ranges(block_start[chunk], n_entries[chunk])]
            pairs = arrays.distinct((np.minimum(a, b) << 32 | np.maximum(a, b))[a != b])
            yield pa.record_batch(
                {"a": family_ids[pairs >> 32], "b": family_ids[pairs & 0xFFFFFFFF]}
            )


def _links(families: DataFrame, pairs: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Find the links in staged family pairs (`a`, `b`), which may be skewed towards one family."""
    joined = pairs
    for side in pairs.columns:
        sets = families.select("family", "sets").toDF(side, f"sets_{side}")
        joined = HotKeys.of(pairs, side).join(joined, sets, side, by=pairs.columns)
    # Rebalance: the join output is far larger than its input, so its partitions are badly sized.
    return joined.hint("rebalance").mapInArrow(
        partial(_verify_candidates, rule), links.LINK_SCHEMA
    )


def _verify_candidates(
    rule: _JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        verified_links = []
        columns = pairs.select(["a", "b", "sets_a", "sets_b"]).columns
        for id_a, id_b, *serialized in zip(*columns, strict=True):
            a, b = map(_Family.load, serialized)
            is_match = a.overlaps(b) >= rule.overlap(
                a.members["size"][:, None], b.members["size"]
            )
            idx_a, idx_b = np.nonzero(
                np.triu(is_match, 1) if id_a == id_b else is_match
            )
            members = np.concatenate([a.members, b.members])
            edges = [(idx_a, len(a.members) + idx_b)]
            verified_links.append(
                links.summarise_links(members["node"], members["copies"], edges)
            )
        yield links.to_record_batch(np.concatenate(verified_links))
