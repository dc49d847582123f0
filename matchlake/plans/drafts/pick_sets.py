"""Per-task NumPy and Arrow routines for the similar-match search.

A pick is a hero id and its side encoded as one integer. A signature is a hash of MIN_SHARED_PICKS picks of a match.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from matchlake.functions.teams import TEAM_SIZE
from matchlake.operators.chunks import (
    first_k_mask,
    elements,
    group_indices_by_value,
    sorted_distinct,
)
from matchlake.schemas import TEAM_COLUMNS

MIN_SHARED_PICKS = 8
STANDARD_PICK_COUNT = 2 * TEAM_SIZE
# A match with this many picks has 12,870 signatures.
MAX_SIGNATURE_PICKS = 16

# Each packed row holds matches with the same pick count (`size`) and target bucket, as serialized arrays.
PACKED_MATCHES_SCHEMA = (
    "bucket int, size int, signatures bigint, ids binary, routes binary, picks binary"
)
PAIRS_SCHEMA = (
    "match_id bigint, past_match_id bigint, shared_picks int, overlong boolean"
)
LOW_32_BITS_MASK = (1 << 32) - 1


def _picks(matches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and encoded value of every distinct pick, ordered by row, side and id."""
    sides = enumerate(elements(matches[team]) for team in TEAM_COLUMNS)
    codes = sorted_distinct(
        np.concatenate(
            [
                rows << 33 | side << 32 | ids & LOW_32_BITS_MASK
                for side, (rows, ids) in sides
            ]
        )
    )
    return codes >> 33, (codes & LOW_32_BITS_MASK) << 1 | codes >> 32 & 1


def _hash_picks(picks: np.ndarray) -> np.ndarray:
    """Hash the picks with SplitMix64, returning one row per pick slot and one column per match."""
    hashes = (picks.T.astype(np.uint64, order="C") + 1) * 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    return hashes ^ hashes >> 31


def _pairs(
    match_ids: np.ndarray,
    past_ids: np.ndarray,
    shared_counts: np.ndarray,
    overlong: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        match_ids,
        past_ids,
        shared_counts.astype(np.int32),
        overlong.astype(bool),
    ]
    return pa.record_batch(
        columns, ["match_id", "past_match_id", "shared_picks", "overlong"]
    )


class SignatureRoutes(dict):
    """Lazy mapping from pick count to routes: groups of signatures with the same `width` outermost picks.

    Each route holds the slots of those picks and, for each of its signatures, the slots that it excludes.
    """

    def __init__(self, width: int):
        self.width = width

    def __missing__(self, size: int) -> list[tuple[list[int], np.ndarray]]:
        groups = defaultdict(list)
        prefix_len = self.width // 2
        for slots in combinations(range(size), MIN_SHARED_PICKS):
            groups[slots[:prefix_len] + slots[prefix_len - self.width :]].append(
                list(set(range(size)).difference(slots))
            )
        self[size] = [
            (list(key_slots), np.array(excluded_slots, int))
            for key_slots, excluded_slots in groups.items()
        ]
        return self[size]


def pack_matches(
    matches: pa.Table, routes: SignatureRoutes, num_buckets: int, max_copies: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield PACKED_MATCHES_SCHEMA batches that route each match to the buckets of its signatures.

    If `max_copies` is set, keep only that many of the newest matches with identical picks.
    """
    matches = matches.sort_by([("match_id", "descending")])
    rows, all_picks = _picks(matches)
    sizes = np.bincount(rows, minlength=len(matches))
    offsets = sizes.cumsum() - sizes
    all_picks = all_picks.astype(np.min_scalar_type(all_picks.max(initial=0)))
    for size, group_rows in group_indices_by_value(sizes):
        if not MIN_SHARED_PICKS <= size <= MAX_SIGNATURE_PICKS:
            continue
        ids = matches["match_id"].to_numpy()[group_rows]
        picks = all_picks[offsets[group_rows, None] + np.arange(size)]
        if max_copies:
            order = np.lexsort(picks.T)
            newest_rows = order[
                first_k_mask(
                    picks[order].view(f"V{size * picks.itemsize}").ravel(), max_copies
                )
            ]
            ids, picks = ids[newest_rows], picks[newest_rows]
        hashes, packed_rows = _hash_picks(picks), []
        signature_counts = np.array(
            [len(excluded_slots) for _, excluded_slots in routes[size]]
        )
        bucket_ids = np.concatenate(
            [
                np.bitwise_xor.reduce(hashes[key_slots]) % num_buckets
                for key_slots, _ in routes[size]
            ]
        )
        for bucket, indices in group_indices_by_value(bucket_ids):
            route_ids, match_rows = np.divmod(indices, len(ids))
            arrays = (
                ids[match_rows].astype(np.int64),
                route_ids.astype(np.uint16),
                picks.take(match_rows, axis=0),
            )
            packed_rows.append(
                (
                    bucket,
                    size,
                    int(signature_counts[route_ids].sum()),
                    *(array.tobytes() for array in arrays),
                )
            )
        types = [
            pa.int32(),
            pa.int32(),
            pa.int64(),
            pa.binary(),
            pa.binary(),
            pa.binary(),
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*packed_rows), types)),
            PACKED_MATCHES_SCHEMA.split()[::2],
        )


class SignatureBucket:
    """Matches unpacked from all or part of a bucket, with the `signatures` routed there and their match `rows`."""

    def __init__(self, packed_rows: list[dict], routes: SignatureRoutes):
        by_layout = defaultdict(list)
        for packed in packed_rows:
            by_layout[
                packed["size"],
                8 * len(packed["picks"]) // len(packed["ids"]) // packed["size"],
            ].append(packed)
        self.ids = np.frombuffer(
            b"".join(packed["ids"] for group in by_layout.values() for packed in group),
            np.int64,
        )
        self.sizes = np.zeros(len(self.ids), np.uint8)
        self.picks = np.zeros(
            (len(self.ids), MAX_SIGNATURE_PICKS),
            f"u{max(itemsize for _, itemsize in by_layout)}",
        )
        signatures, rows, offset = [], [], 0
        for (size, itemsize), group in by_layout.items():
            picks = np.frombuffer(
                b"".join(packed["picks"] for packed in group), f"u{itemsize}"
            ).reshape(-1, size)
            route_ids = np.frombuffer(
                b"".join(packed["routes"] for packed in group), np.uint16
            )
            (
                self.picks[offset : offset + len(picks), :size],
                self.sizes[offset : offset + len(picks)],
            ) = (picks, size)
            for route_id, indices in group_indices_by_value(route_ids):
                hashes = _hash_picks(picks.take(indices, axis=0))
                excluded_slots = routes[size][route_id][1]
                route_signatures = np.tile(
                    np.bitwise_xor.reduce(hashes), (len(excluded_slots), 1)
                )
                for slots in excluded_slots.T:
                    route_signatures ^= hashes[slots]
                signatures.append(route_signatures.ravel())
                rows.append(
                    np.tile((offset + indices).astype(np.int32), len(excluded_slots))
                )
            offset += len(picks)
        self.signatures = np.concatenate(signatures).view(np.int64)
        self.rows = np.concatenate(rows)


def _prefilter_signatures(
    bucket: SignatureBucket, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted signatures of `bucket` that may be in `signatures`, with their row indices.

    A bitmap filter drops most non-matching signatures before the sort, but allows false positives.
    """
    mask = (1 << (8 * len(signatures)).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[signatures & mask] = True
    indices = np.flatnonzero(bitmap[bucket.signatures & mask])
    indices = indices[bucket.signatures[indices].argsort()]
    return bucket.signatures[indices], bucket.rows[indices].astype(np.int64)


def find_pairs_by_signature(
    queries: SignatureBucket, stored: SignatureBucket, k: int
) -> pa.RecordBatch:
    """Pair each query match with the `k` newest stored matches that share a signature, ranking overlong pairs last."""
    stored_signatures, stored_rows = _prefilter_signatures(stored, queries.signatures)
    query_signatures, query_rows = _prefilter_signatures(queries, stored_signatures)
    newest_first = stored.ids.argsort()[::-1]
    recency_rank = newest_first.argsort()
    # Bit-pack the key so that one sort orders by signature group, overlong flag and the stored match's recency.
    candidates = np.sort(
        first_k_mask(stored_signatures).cumsum() << 33
        | (stored.sizes[stored_rows] > STANDARD_PICK_COUNT) << 32
        | recency_rank[stored_rows]
    )
    is_top_k = first_k_mask(candidates >> 32, k)
    stored_signatures = stored_signatures[is_top_k]
    candidates = candidates[is_top_k] & (1 << 33) - 1
    starts = stored_signatures.searchsorted(query_signatures)
    counts = stored_signatures.searchsorted(query_signatures, "right") - starts
    hits = candidates[
        np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(counts.sum())
    ]
    pairs = sorted_distinct(
        np.repeat(
            query_rows << 33 | (queries.sizes[query_rows] > STANDARD_PICK_COUNT) << 32,
            counts,
        )
        | hits
    )
    pairs = pairs[first_k_mask(pairs >> 33, k)]
    query_rows = pairs >> 33
    stored_rows = newest_first[pairs & LOW_32_BITS_MASK]
    shared_counts = np.zeros(len(pairs), np.int32)
    stored_picks = stored.picks[stored_rows].T.copy()
    is_filled = np.arange(MAX_SIGNATURE_PICKS)[:, None] < stored.sizes[stored_rows]
    query_sizes = queries.sizes[query_rows]
    for slot, picks in enumerate(queries.picks[query_rows].T.copy()):
        shared_counts += (slot < query_sizes) & (
            (stored_picks == picks) & is_filled
        ).any(axis=0)
    return _pairs(
        queries.ids[query_rows], stored.ids[stored_rows], shared_counts, pairs >> 32 & 1
    ).filter(shared_counts >= MIN_SHARED_PICKS)


def _count_shared_picks(smaller: pa.Table, larger: pa.Table) -> Iterator[np.ndarray]:
    """For each match in `smaller`, yield the number of picks it shares with each match in `larger`."""
    rows, picks = _picks(larger)
    inverted_index = {
        pick: rows[indices] for pick, indices in group_indices_by_value(picks)
    }
    frequent = {
        pick: pick_rows
        for pick, pick_rows in inverted_index.items()
        if 64 * STANDARD_PICK_COUNT * len(pick_rows) > len(picks)
    }
    indicators = {
        pick: np.bincount(pick_rows, minlength=len(larger)).astype(np.uint8)
        for pick, pick_rows in frequent.items()
    }
    rows, picks = _picks(smaller)
    for match_picks in np.split(picks, rows.searchsorted(np.arange(1, len(smaller)))):
        counts = np.zeros(len(larger), np.min_scalar_type(len(match_picks)))
        for pick in match_picks.tolist():
            if pick in indicators:
                counts += indicators[pick]
            elif pick in inverted_index:
                counts[inverted_index[pick]] += 1
        yield counts


def find_pairs_by_overlap(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Pair each query match with its `k` newest similar matches by brute force, flagging every pair as overlong."""
    stored = stored.sort_by([("match_id", "descending")])
    results = [np.zeros((3, 0), int)]
    if len(queries) <= len(stored):
        for query_idx, counts in enumerate(_count_shared_picks(queries, stored)):
            hits = np.flatnonzero(counts >= MIN_SHARED_PICKS)[:k]
            results.append(
                np.array([np.full(len(hits), query_idx), hits, counts[hits]])
            )
    else:
        remaining = np.full(len(queries), k)
        for stored_idx, counts in enumerate(_count_shared_picks(stored, queries)):
            hits = np.flatnonzero(counts >= MIN_SHARED_PICKS)
            hits = hits[remaining[hits] > 0]
            remaining[hits] -= 1
            results.append(
                np.array([hits, np.full(len(hits), stored_idx), counts[hits]])
            )
    query_idx, stored_idx, shared_counts = np.hstack(results)
    ids = (
        queries["match_id"].to_numpy()[query_idx],
        stored["match_id"].to_numpy()[stored_idx],
    )
    return pa.table(_pairs(*ids, shared_counts, np.ones(len(shared_counts))))
