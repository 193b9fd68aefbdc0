"""Packs documents into training sequences of several allowed lengths, with little padding and few document splits.

The method is best-fit decreasing for bins of variable cost and size (Crainic, Perboli, Rei and Tadei,
"Efficient lower bounds and heuristics for the variable cost and size bin packing problem", 2011).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.documents import DOC_KEY, doc_rank, text_hash, join_decisions
from stockyard.llm.tasks import map_groups, map_values
from stockyard.llm.tokens import Tokenizer
from stockyard.session import materialize

# Training cost of one sequence of each allowed length, in tokens: fixed overhead, a linear term, and attention.
SEQUENCE_COSTS = {
    length: 256 + length + length**2 / 16_384
    for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = """
    doc_id bigint, text_hash bigint, first_token bigint, n_tokens int, sequence_id bigint, capacity int, position int"""


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return a (capacity, item indices) pair for each bin.

    In descending order of size, each item goes into the open bin with the tightest fit, regardless of capacity. If
    none has room, a new bin is opened with the lowest cost per token that fits the item. Finally, each bin is
    resized to the cheapest capacity that fits its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))

    def find_first_fit(capacities: list[int], size: int) -> int:
        return next(capacity for capacity in capacities if capacity >= size)

    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            free_space = find_first_fit(by_unit_cost, size)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [
        (find_first_fit(by_cost, sum(sizes[item] for item in items)), items)
        for items in bins
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_size: int = 4096,
) -> DataFrame:
    """Assign all document tokens to sequences and return one row per document chunk.

    A chunk is the `n_tokens` tokens starting at `first_token` of the document (`doc_id`, `text_hash`). It is placed
    at `position` in the sequence `sequence_id`, whose length is `capacity`, one of the keys of `costs`. Each document
    ends in an end-of-text token, which is the only token of a null or empty text. Only documents that exceed the
    largest capacity are split. Duplicate rows are packed once per occurrence, and size ties are broken by id.

    Chunks are hash-partitioned into pools of about `pool_size` that are packed independently. Only token counts are
    shuffled, and the result does not depend on how the input is partitioned.
    """
    if not costs or min(costs) < 1 or pool_size < 1:
        raise ValueError(
            "Packing needs at least one capacity, and capacities and pools must be positive"
        )
    max_capacity = max(costs)
    length = tokenizer.count_column(_to_valid_utf8(F.col("text"))) + 1
    lengths = materialize(docs.select("doc_id", text_hash(), length.alias("length")))
    n_pools = math.ceil(
        (lengths.agg(F.sum(F.ceil(F.col("length") / max_capacity))).first()[0] or 1)
        / pool_size
    )
    chunks = lengths.selectExpr(
        "*", f"explode(sequence(0, length - 1, {max_capacity})) AS first_token"
    ).selectExpr(
        "* EXCEPT (length)",
        f"least(length - first_token, {max_capacity}) AS n_tokens",
        f"pmod(xxhash64(doc_id, text_hash, first_token), {n_pools}) AS pool",
    )

    def pack_pool(rows: Iterator[dict]) -> Iterator[tuple]:
        # Only a heavily duplicated row can overfill a pool, which is then packed in batches.
        bins = (
            (capacity, [batch[item] for item in items])
            for batch in batched(rows, 2 * pool_size)
            for capacity, items in best_fit_decreasing(
                [chunk["n_tokens"] for chunk in batch], costs
            )
        )
        for bin_index, (capacity, bin_chunks) in enumerate(bins):
            position = 0
            for chunk in bin_chunks:
                placement = bin_index * n_pools + chunk["pool"], capacity, position
                yield chunk["doc_id"], chunk["text_hash"], chunk["first_token"], chunk[
                    "n_tokens"
                ], *placement
                position += chunk["n_tokens"]

    return map_groups(
        chunks,
        ["pool"],
        lambda: pack_pool,
        _PLACEMENT_SCHEMA,
        ["doc_id", "text_hash", "first_token"],
    )


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the training sequences from the placements returned by `pack_documents`.

    `input_ids` is padded to `capacity` with end-of-text tokens. `doc_ids` and `lengths` describe the chunks in
    order, so that attention can be masked at chunk boundaries.
    """

    def make_chunker():
        encode = tokenizer.encoder()

        def encode_chunks(doc: dict) -> list[list[int]]:
            token_ids = [*encode(doc["text"]), tokenizer.end_of_text]
            return [
                token_ids[
                    chunk["first_token"] : chunk["first_token"] + chunk["n_tokens"]
                ]
                for chunk in doc["pieces"]
            ]

        return encode_chunks

    placements_by_doc = placements.groupBy(doc_rank(), "text_hash").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    texts = join_decisions(
        docs.select("doc_id", "text"), placements_by_doc
    ).dropDuplicates(DOC_KEY)
    token_ids = map_values(
        F.struct(_to_valid_utf8(F.col("doc.text")).alias("text"), "pieces"),
        make_chunker,
        "array<array<int>>",
    )
    chunks = texts.select("pieces", token_ids.alias("ids")).select(
        F.inline(F.arrays_zip("pieces", "ids"))
    )
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("position", "doc_id", "n_tokens", "ids"))
    )
    sequences = (
        chunks.select("pieces.*", "ids")
        .groupBy("sequence_id", "capacity")
        .agg(sorted_chunks.alias("parts"))
    )
    tokens = F.flatten("parts.ids")
    padding = F.array_repeat(
        F.lit(tokenizer.end_of_text), F.col("capacity") - F.size(tokens)
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        F.concat(tokens, padding).alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.n_tokens").alias("lengths"),
    )


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
