"""PageRank over a collaboration graph of people who work together in crews.

The edge weight between two members is the number of works they share. The edges are never
materialised: each iteration sums the rank contributions per crew and gives each member that sum
minus their own contribution. This takes one row per crew membership instead of one per pair.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import integer_divide
from reeltally.operators.skew import explode_salts, join_lookup, salt_count, assign_salt
from reeltally.sources.scratch import iterate, materialise
from reeltally.sources.sizing import hint_shuffle_join_unless_tiny

_CHECKPOINT_INTERVAL = 4
_PEOPLE_PER_MASK = 64


def collaboration_rank(
    works: DataFrame, members: Column, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``member``, distinct ``partners`` count and ``rank`` for everyone with a partner.

    ``members`` is the array of a work's distinct members. Ranks average 1. The iteration converges
    when no rank has a relative change greater than ``tolerance``.
    """
    people, memberships = _build_graph(works, members)

    def run_steps(state):
        for _ in range(_CHECKPOINT_INTERVAL):
            state = _richardson_step(state, memberships, damping)
        return state

    initial = people.withColumns({"rank": F.lit(1.0), "previous": F.lit(1.0)})
    unconverged = F.abs(F.col("rank") - F.col("previous")) > tolerance * F.col("rank")
    ranks = iterate(
        initial, run_steps, until=lambda state: state.filter(unconverged).isEmpty()
    )
    partner_count = F.col("largest.others") + F.coalesce("further", F.lit(0))
    ranked = hint_shuffle_join_unless_tiny(people).join(
        ranks.select("person", "rank"), "person"
    )
    return (
        hint_shuffle_join_unless_tiny(ranked)
        .join(_count_additional_partners(memberships), "person", "left")
        .select("member", partner_count.alias("partners"), "rank")
    )


def _build_graph(works: DataFrame, members: Column) -> tuple[DataFrame, DataFrame]:
    """Build the people and crew membership tables, with numeric ``person`` and ``crew`` IDs.

    Works with the same members form one crew. Memberships of people in very many crews are salted.
    People with the same largest crew get consecutive IDs, so that they fit into few bitmasks.
    """
    crew_members = materialise(
        works.groupBy(F.sort_array(members).alias("members"))
        .agg(F.count("*").alias("works"))
        .filter(F.size("members") > 1)
        .withColumns(
            {"crew": F.monotonically_increasing_id(), "others": F.size("members") - 1}
        )
        .select("crew", "works", "others", F.explode("members").alias("member"))
    )
    people = materialise(
        crew_members.groupBy("member")
        .agg(
            F.count("*").alias("seats"),
            salt_count(F.count("*")).alias("salts"),
            F.sum(F.col("works") * F.col("others")).alias("strength"),
            F.max(F.struct("others", "crew")).alias("largest"),
        )
        .orderBy("largest.crew", "member")
        .withColumn("person", F.monotonically_increasing_id())
    )
    memberships = join_lookup(
        crew_members, people, ["member"], spread=["crew"], sizes="seats"
    ).select(
        "crew",
        "works",
        "person",
        assign_salt(["crew"], F.col("salts")).alias("salt"),
        F.col("largest.crew").alias("largest_crew"),
    )
    return people, materialise(memberships)


def _richardson_step(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Run one step of the second-order Richardson method (Golub and Varga, 1961).

    The graph is undirected, so the eigenvalues are real and this momentum is optimal: at a damping
    of 0.85 each step scales the error by 0.56, compared with 0.85 for power iteration.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    contrib = F.col("rank") / F.col("strength")
    # A crew's rows came from a single array, so a window partition is no larger than one input row.
    incoming = F.col("works") * (
        F.sum(contrib).over(Window.partitionBy("crew")) - contrib
    )
    new_rank = (1 - damping) + damping * F.sum("drawn")
    return (
        state.withColumn("salt", explode_salts(F.col("salts")))
        .join(hint_shuffle_join_unless_tiny(memberships), ["person", "salt"])
        .withColumn("drawn", incoming)
        .groupBy("person", "strength", "salts")
        .agg(
            (momentum * new_rank + (1 - momentum) * F.max("previous")).alias("rank"),
            F.max("rank").alias("previous"),
        )
    )


def _count_additional_partners(memberships: DataFrame) -> DataFrame:
    """Count each person's distinct partners outside their largest crew.

    A crew is encoded as one bitmask per block of consecutive person IDs in which it has members.
    A person's crews are combined with bitwise OR, which avoids enumerating every pair of members
    in large overlapping crews.
    """
    person = F.col("person")
    bit_index = (person % _PEOPLE_PER_MASK).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    masks = materialise(
        memberships.groupBy(
            "crew", integer_divide(person, _PEOPLE_PER_MASK).alias("block")
        ).agg(F.bit_or(bit).alias("mask"))
    )
    other_memberships = memberships.filter(F.col("crew") != F.col("largest_crew"))
    partner_masks = (
        join_lookup(other_memberships, masks, ["crew"], spread=["person"])
        .groupBy("person", F.col("largest_crew").alias("crew"), "block")
        .agg(F.bit_or("mask").alias("met"))
    )
    additional_mask = F.col("met").bitwiseAND(
        F.bitwise_not(F.coalesce("mask", F.lit(0)))
    )
    return (
        join_lookup(
            partner_masks, masks, ["crew", "block"], spread=["person"], how="left"
        )
        .groupBy("person")
        .agg(F.sum(F.bit_count(additional_mask)).alias("further"))
    )
