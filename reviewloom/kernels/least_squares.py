"""The least-squares step of the factor model.

With the other side's vectors ``y`` held fixed, the optimal vector for a key with ``n`` reviews of
confidence ``c`` solves ``(G + sum(c y y') + regularisation * n * I) x = b``, where ``G`` is the
Gram matrix of all fixed vectors and ``b = sum((1 + c) y)`` (Hu, Koren and Volinsky, 2008). The
key's contribution to the objective is then ``sum(1 + c + regularisation * |y|^2) - b . x``.
"""

import io
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import (
    encode,
    from_matrix,
    coalesce_batches,
    lookup,
    to_matrix,
)

# Keys are solved in batches of about this many reviews, so that each batch fits in the CPU cache.
REVIEWS_PER_BATCH = 2_048

# Every message carries a Gram matrix, so stored vectors are sent in batches of about this size.
BYTES_PER_SEND = 32 << 20

_SUMS_SCHEMA = pa.schema({"key": pa.string(), "sums": pa.list_(pa.float64())})
_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["block", "sender"], pa.int32())
    | dict.fromkeys(["unnamed", "vectors", "gram", "sums"], pa.binary())
)

# ``sender`` is a sort key that orders messages by source block, then by first bundle number.
_SENDERS_PER_BLOCK = 1 << 20


def pack_block(reviews: pa.Table) -> pa.Table:
    """Pack the reviews of one ``home`` block into a single row, indexed once for all iterations.

    Reviews with a hot partner are also stored as ``links``; a hot key contributes only these.
    Partners are indexed in the order their vectors arrive: by block and key, with hot keys last.
    """
    block_id = reviews["home"][:1]
    links = reviews.filter(reviews["partner_block"].is_null())
    links = links.select(["key", "partner", "partner_home", "confidence"])
    reviews = reviews.filter(reviews["block"].is_valid())
    reviews = reviews.sort_by([("key", "ascending"), ("partner", "ascending")])
    aggregations = [("partner", "count"), ("partner_block", "distinct")]
    owners = (
        reviews.group_by("key", use_threads=False)
        .aggregate(aggregations)
        .sort_by("key")
    )
    partner_cols = ["partner_block", "partner"]
    partners = reviews.group_by(partner_cols, use_threads=False).aggregate([])
    partners = partners.sort_by([(name, "ascending") for name in partner_cols])[
        "partner"
    ]
    partner_idx = lookup(reviews["partner"], partners)
    entries = pa.table(
        {"partner": partner_idx.astype(np.int32), "confidence": reviews["confidence"]}
    )
    tables = {
        "owners": owners,
        "partners": pa.table({"key": partners}),
        "entries": entries,
    }
    tables["links"] = links
    return pa.table({"block": block_id} | {k: [_packed(v)] for k, v in tables.items()})


def solve_block(
    block: pa.Table,
    fixed_vectors: pa.Table,
    gram: np.ndarray,
    regularisation: float,
    unnamed: Sequence[np.ndarray] = (),
) -> pa.Table:
    """Solve for the vector of each key in a packed block, given its partners' ``fixed_vectors``.

    The first partners' vectors may instead be passed without keys in ``unnamed``, as flat arrays
    in partner order.
    """
    owners, partners, entries = (
        _deserialize_table(block[n]) for n in ("owners", "partners", "entries")
    )
    keys = owners["key"]
    counts = owners["partner_count"].to_numpy()
    starts = np.cumsum(counts) - counts
    num_unkeyed = sum(map(len, unnamed)) // len(gram)
    positions = np.append(
        np.arange(num_unkeyed),
        num_unkeyed + lookup(partners["key"][num_unkeyed:], fixed_vectors["key"]),
    )
    partner_idx = positions[entries["partner"].to_numpy()]
    confidences = entries["confidence"].to_numpy()
    keyed = (chunk.flatten().to_numpy() for chunk in fixed_vectors["factors"].chunks)
    fixed_matrix = np.concatenate([np.empty(0, np.float32), *unnamed, *keyed]).reshape(
        -1, len(gram)
    )
    eigenvalues, basis = np.linalg.eigh(gram)

    solved = np.empty((len(keys), len(gram)), np.float32)
    losses = np.empty(len(keys))
    for count, batch in _batch_by_review_count(counts):
        rows = starts[batch, None] + np.arange(count)
        rotated = (
            fixed_matrix.take(partner_idx[rows.ravel()], axis=0).astype(np.float64)
            @ basis
        )
        vectors = rotated.reshape(len(batch), count, -1)
        confidence = confidences[rows, None]
        solution = _solve_diagonal(
            vectors, confidence, eigenvalues + regularisation * count
        )
        solved[batch], flat = solution[:, :, 0] @ basis.T, rotated.reshape(
            len(batch), -1
        )
        residual_loss = ((1 + confidence) * (1 - vectors @ solution)).sum(axis=(1, 2))
        losses[batch] = residual_loss + regularisation * np.vecdot(flat, flat)

    return pa.table(
        {
            "key": keys,
            "review_count": counts,
            "factors": from_matrix(solved),
            "loss": losses,
            "needed_by": owners["partner_block_distinct"],
        }
    )


def build_messages(
    vectors: pa.Table,
    num_blocks: int,
    regularisation: float,
    home: pa.Table | None = None,
    as_solved: bool = False,
) -> pa.Table:
    """Build one message per block with the vectors it needs and the Gram matrix of all ``vectors``.

    If their packed ``home`` block is given, each message also carries their ``equation_sums`` for
    the hot keys assigned to the destination block. With ``as_solved``, the vectors are still in the
    order in which ``home`` solved them, so keys are omitted for all but the hot ones.
    """
    if not vectors.num_rows:
        return pa.table({})
    vectors = vectors.combine_chunks()
    payload, (matrix, rows, targets) = vectors.select(
        ["key", "factors"]
    ), _extract_factors_and_routes(vectors)
    batches = (
        matrix[batch_slice].astype(np.float64) for batch_slice in _runs(len(matrix))
    )
    gram = sum(batch.T @ batch for batch in batches).tobytes()
    partial_sums, sender, num_unkeyed = (
        [[_SUMS_SCHEMA.empty_table()] for _ in range(num_blocks)],
        None,
        0,
    )
    if home:
        for chunk in _iter_hot_key_chunks(_deserialize_table(home["links"]), payload):
            partial_sums[chunk["home"][0].as_py()].append(
                equation_sums(chunk, regularisation)
            )
        if as_solved:
            sender, num_unkeyed = home["block"][
                0
            ].as_py() * _SENDERS_PER_BLOCK, _owner_count(home)

    def build_message(block: int) -> pa.Table:
        needed_rows = rows[targets == block]
        unkeyed_rows, keyed_rows = np.split(
            needed_rows, [np.searchsorted(needed_rows, num_unkeyed)]
        )
        return pa.table(
            {
                "block": pa.array([block], pa.int32()),
                "sender": pa.array([sender], pa.int32()),
                "unnamed": _as_binary(matrix.take(unkeyed_rows, axis=0)),
                "vectors": [_packed(payload.take(keyed_rows))],
                "gram": [gram],
                "sums": [
                    _packed(
                        pa.concat_tables(
                            sums.cast(_SUMS_SCHEMA) for sums in partial_sums[block]
                        )
                    )
                ],
            }
        )

    return pa.concat_tables(map(build_message, range(num_blocks)))


def coalesce_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce batches of stored vectors into larger tables to amortise per-message overhead."""
    return coalesce_batches(batches, BYTES_PER_SEND)


def sort_by_block_order(vectors: pa.Table, home: pa.Table) -> pa.Table:
    """Sort stored vectors in the key order of their packed ``home`` block, unmatched keys last."""
    if not home.num_rows or not vectors.num_rows:
        return vectors
    block_keys = _deserialize_table(home["owners"])["key"]
    return vectors.take(
        pc.sort_indices(pc.index_in(vectors["key"], value_set=block_keys))
    )


def solve_from_messages(
    block: pa.Table, messages: pa.Table, num_blocks: int, regularisation: float
) -> pa.Table:
    """Run ``solve_block`` on a block's incoming messages, and ``solve_sums`` for its hot keys."""
    if not messages.num_rows:
        return pa.table({})
    sender_order = pc.sort_indices(messages["sender"]).to_pylist()
    grams = messages["gram"].take(sender_order).drop_null()
    gram = sum(np.frombuffer(partial_gram.as_buffer()) for partial_gram in grams)
    gram = gram.reshape(math.isqrt(len(gram)), -1)
    solved = []
    partial_sums = _deserialize_table(messages["sums"].drop_null())
    if block.num_rows:
        keyed = _deserialize_table(messages["vectors"].drop_null())
        unkeyed_bytes = messages["unnamed"]
        unkeyed = [
            np.frombuffer(unkeyed_bytes[row].as_buffer(), np.float32)
            for row in sender_order
        ]
        solved.append(solve_block(block, keyed, gram, regularisation, unkeyed))
    if partial_sums.num_rows:
        (key_idx, keys), sums = encode(partial_sums["key"]), to_matrix(
            partial_sums["sums"]
        )
        totals = np.zeros((len(keys), sums.shape[1]))
        np.add.at(totals, key_idx, sums)
        sums_by_key = pa.record_batch({"key": keys, "sums": from_matrix(totals)})
        all_blocks = from_matrix(
            np.tile(np.arange(num_blocks, dtype=np.int32), (len(keys), 1))
        )
        hot_vectors = solve_sums(sums_by_key, gram, regularisation).append_column(
            "needed_by", all_blocks
        )
        solved.append(pa.table(hot_vectors))
    return (
        pa.concat_tables(solved, promote_options="permissive")
        if solved
        else pa.table({})
    )


def to_bundles(
    solved: pa.Table,
    num_blocks: int,
    regularisation: float,
    home: pa.Table,
    block: pa.Scalar,
) -> pa.Table:
    """Serialize a block's solved vectors into a few numbered bundles, one per row.

    Any task can turn these into messages without the block's reviews. Bundle 0 holds the block's
    messages minus their unkeyed vectors. The other bundles hold each of those vectors once, which
    is far cheaper to store.
    """
    if not solved.num_rows:
        return pa.table({})
    unkeyed = solved.select(["factors", "needed_by"])[: _owner_count(home)]
    routes = solved["needed_by"][unkeyed.num_rows :]
    routes = pa.chunked_array([pa.nulls(unkeyed.num_rows, routes.type), *routes.chunks])
    with_hot_routes = solved.select(["key", "factors"]).append_column(
        "needed_by", routes
    )
    parts = [
        build_messages(
            with_hot_routes, num_blocks, regularisation, home, as_solved=True
        )
    ]
    parts += [unkeyed[batch_slice] for batch_slice in _runs(unkeyed.num_rows)]
    bundle_numbers = np.arange(len(parts), dtype=np.int32)
    bundles = list(map(_packed, parts))
    return pa.table(
        {
            "block": pa.repeat(block, len(parts)),
            "number": bundle_numbers,
            "solved": bundles,
        }
    )


def bundles_to_messages(bundles: pa.Table, num_blocks: int) -> Iterator[pa.Table]:
    """Yield the messages for any ``to_bundles`` rows, merging consecutive bundles of a block."""
    bundles = bundles.sort_by([("block", "ascending"), ("number", "ascending")])
    is_first = pc.equal(bundles["number"], 0)
    if pc.any(is_first).as_py():
        yield _deserialize_table(bundles["solved"].filter(is_first))
    bundles = bundles.filter(pc.invert(is_first))
    senders = (
        bundles["block"].to_numpy() * _SENDERS_PER_BLOCK + bundles["number"].to_numpy()
    )
    starts = np.flatnonzero(np.diff(senders, prepend=-1) != 1)
    for start, stop in pairwise([*starts, len(senders)]):
        vectors = _deserialize_table(bundles["solved"][start:stop]).combine_chunks()
        matrix, rows, targets = _extract_factors_and_routes(vectors)
        for block in range(num_blocks):
            unkeyed = _as_binary(matrix.take(rows[targets == block], axis=0))
            yield pa.table(
                [[block], [senders[start]], unkeyed, *[[None]] * 3],
                schema=_MESSAGE_SCHEMA,
            )


def equation_sums(chunk: pa.Table, regularisation: float) -> pa.Table:
    """Compute one key's partial normal-equation sums from a chunk of reviews with partner vectors."""
    vectors = to_matrix(chunk["factors"])
    confidence = chunk["confidence"].to_numpy()
    constant = (1 + confidence).sum() + regularisation * (vectors**2).sum()
    outer = vectors.T @ (vectors * confidence[:, None])
    sums = np.concatenate(
        [[len(vectors), constant], (1 + confidence) @ vectors, outer.ravel()]
    )
    return pa.table({"key": chunk["key"][:1], "sums": from_matrix(sums[None])})


def solve_sums(
    sums_by_key: pa.RecordBatch, gram: np.ndarray, regularisation: float
) -> pa.RecordBatch:
    """Solve for the vector of each key from its aggregated ``equation_sums``."""
    rank = len(gram)
    counts, constants, rhs, outer = np.split(
        to_matrix(sums_by_key["sums"]), [1, 2, 2 + rank], 1
    )
    ridge = regularisation * counts[:, :, None] * np.eye(rank)
    solved = np.linalg.solve(
        gram + outer.reshape(ridge.shape) + ridge, rhs[:, :, None]
    )[..., 0]
    return pa.record_batch(
        {
            "key": sums_by_key["key"],
            "review_count": counts[:, 0].astype(np.int64),
            "factors": from_matrix(solved.astype(np.float32)),
            "loss": constants[:, 0] - (solved * rhs).sum(axis=1),
        }
    )


def _extract_factors_and_routes(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``factors`` matrix and ``needed_by`` exploded into row indices and block ids."""
    matrix = (
        pc.list_flatten(vectors["factors"]).to_numpy().reshape(vectors.num_rows, -1)
    )
    routes = vectors["needed_by"].combine_chunks()
    return (
        matrix,
        pc.list_parent_indices(routes).to_numpy(),
        pc.list_flatten(routes).to_numpy(),
    )


def _owner_count(home: pa.Table) -> int:
    return _deserialize_table(home["owners"]).num_rows if home.num_rows else 0


def _packed(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


def _as_binary(values: np.ndarray) -> pa.Array:
    """Wrap an array's bytes as a single binary value without copying."""
    offsets = pa.array([0, values.nbytes], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(values)])


def _deserialize_table(column: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(blob.as_buffer()).read_all() for blob in column
    )


def _runs(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + REVIEWS_PER_BATCH)
        for start in range(0, num_rows, REVIEWS_PER_BATCH)
    )


def _iter_hot_key_chunks(links: pa.Table, vectors: pa.Table) -> Iterator[pa.Table]:
    """Yield each hot ``key``'s reviews in chunks, with its ``home`` and its partners' ``factors``."""
    rows = pa.array(lookup(links["key"], vectors["key"]))
    links = links.set_column(0, "row", rows).rename_columns(
        ["row", "key", "home", "confidence"]
    )
    for key in links["key"].unique():
        key_links = links.filter(pc.equal(links["key"], key))
        for batch_slice in _runs(key_links.num_rows):
            yield key_links[batch_slice].append_column(
                "factors", vectors["factors"].take(key_links["row"][batch_slice])
            )


def _batch_by_review_count(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the review count and key indices for each batch of keys that share a review count."""
    for count in np.unique(counts):
        key_idx, batch_size = np.flatnonzero(counts == count), max(
            1, REVIEWS_PER_BATCH // count
        )
        yield from (
            (count, key_idx[start : start + batch_size])
            for start in range(0, len(key_idx), batch_size)
        )


def _solve_diagonal(
    vectors: np.ndarray, confidence: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve for keys with the same review count, in a basis where ``G`` is diagonal.

    Most keys have far fewer reviews than factors. The Woodbury identity then gives the same
    vector from a system with one unknown per review.
    """
    _, num_reviews, rank = vectors.shape
    transposed = vectors.transpose(0, 2, 1)
    if num_reviews < rank:
        scaled = transposed / ridge[:, None]
        system = vectors @ scaled + np.eye(num_reviews) / confidence
        return scaled @ np.linalg.solve(system, 1 + 1 / confidence)
    system = transposed @ (vectors * confidence) + np.diag(ridge)
    return np.linalg.solve(system, transposed @ (1 + confidence))
