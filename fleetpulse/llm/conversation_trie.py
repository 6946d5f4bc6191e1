"""A prefix trie over conversations that are put together from parts.

Many conversations open with turns that another one, their base, already has.
Such a conversation is the first turns of its base and its own later turns. The
trie over all of them is built without writing any of them out:

* A sequence of turns has the fingerprint x1*B + x2*B^2 + ... modulo a prime.
  Two sequences combine to f + B^n * g, with n the length of the first, so the
  fingerprint of every prefix follows from sums within the stored turns: those
  of the base up to the cut, and the own ones after it, moved into place.
* Equal fingerprints at one depth are a node. Each turn carries a reference to
  its role and text. A node is right if its parent is one node and all its last
  turns have one reference; if any isn't, another factor B is taken.
* Each node belongs to its member with the least id, and a member that owns one
  node owns all below it on its way. So what a whole subtree holds is a plain
  sum over the members of its top, however deep it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.operators.skew import look_up

#: A fingerprint has two parts: number, the turn reference it is made from, and prime.
PARTS = ((0, "ref", 2147483647), (1, "ref2", 2147483629))
#: Factors B, tried in this order.
FACTORS = (1000003, 805306457, 402653189)


def _power(n: Column, factor: int, prime: int) -> Column:
    """factor^n modulo a prime, for n below 2^32, from the hex digits of n."""
    found = F.lit(1).cast("long")
    for shift in range(0, 32, 4):
        table = F.array(*[F.lit(pow(factor, digit << shift, prime)) for digit in range(16)])
        digit = F.shiftright(n, shift).bitwiseAND(F.lit(15)).cast("int")
        found = (found * F.get(table, digit)) % prime
    return found


def _turns(conversations: DataFrame) -> DataFrame:
    """One small row per turn, sorted over all tasks.

    (conv_id, place) gives the order; `part` says which task had the row, so
    that a very long conversation stays split into pieces of bounded size.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = stored(
        conversations.filter("conv_id IS NOT NULL").select(
            "conv_id",
            "turn",
            F.xxhash64(role, text).alias("ref"),
            F.xxhash64(F.lit("second reference"), role, text).alias("ref2"),
            F.char_length(text).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "turns",
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "ref", "ref2", "row"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return stored(
        ordered.select(
            "conv_id", "ref", "ref2", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
        ),
        "ordered-turns",
    )


def _prefixes(turns: DataFrame, factor: int) -> tuple[DataFrame, DataFrame]:
    """Number the turns of each conversation from 1 and sum up to each of them.

    Returns the turns with their number `n`, terms `t0` and `t1` of the
    fingerprint, and the sums so far: `f0`, `f1` and `sizes` (code points); and
    one row per piece of a conversation with the number of all its turns.
    """
    piece = Window.partitionBy("part", "conv_id").orderBy("place")
    so_far = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.withColumn("k", F.row_number().over(piece).cast("long"))
    terms = {f"t{i}": F.pmod(F.col(r), F.lit(p)) * _power(F.col("k"), factor, p) % p for i, r, p in PARTS}
    rows = stored(rows.withColumns(terms), "pieces")

    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("part", "conv_id").agg(
        F.count(F.lit(1)).alias("length"), F.sum("size").alias("size"), F.sum("t0").alias("t0"), F.sum("t1").alias("t1")
    )
    pieces = pieces.withColumns(
        {
            "turns": F.sum("length").over(Window.partitionBy("conv_id")),
            "n_before": F.coalesce(F.sum("length").over(before), F.lit(0)),
            "sizes_before": F.coalesce(F.sum("size").over(before), F.lit(0)),
        }
    )
    pieces = stored(pieces.withColumns({f"b{i}": _power(F.col("n_before"), factor, p) for i, _, p in PARTS}), "piece-sums")
    sums = {f"f{i}_before": F.coalesce(F.sum(F.col(f"t{i}") % p * F.col(f"b{i}") % p).over(before), F.lit(0)) for i, _, p in PARTS}
    moves = pieces.select("part", "conv_id", "n_before", "sizes_before", "b0", "b1", *[c.alias(n) for n, c in sums.items()])

    moved = rows.join(moves, ["part", "conv_id"]).withColumns(
        {f"t{i}": F.col(f"t{i}") * F.col(f"b{i}") % p for i, _, p in PARTS}
    )
    numbered = moved.select(
        "part", "conv_id", (F.col("n_before") + F.col("k")).alias("n"), "ref", "ref2", "t0", "t1", "size",
        (F.col("sizes_before") + F.sum("size").over(so_far)).alias("sizes"),
        *[((F.col(f"f{i}_before") + F.sum(f"t{i}").over(so_far)) % p).alias(f"f{i}") for i, _, p in PARTS],
    )
    return stored(numbered, "numbered-turns"), pieces.select("part", "conv_id", "turns")


def _rebuilt(turns: DataFrame, base: Column, head: Column, longest_head: int, factor: int) -> DataFrame:
    """One row per conversation and depth of its put-together form, from 0 on.

    f is the fingerprint of all turns so far, g that of all but the last;
    `is_end` marks the whole conversation.
    """
    numbered, pieces = _prefixes(turns, factor)
    openings = stored(
        numbered.filter(F.col("n") <= longest_head)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "ref", "ref2", "t0", "t1", "size", "sizes", "f0", "f1"))).alias("opening")),
        "openings",
    )
    nothing = F.lit(0).cast("long")
    cuts = openings.select("conv_id", "opening", base.alias("base"), head.cast("int").alias("cut"))
    bases = openings.select(F.col("conv_id").alias("base"), F.slice("opening", 1, longest_head).alias("base_opening"))
    no_turns = F.array().cast(openings.schema["opening"].dataType)
    cuts = cuts.join(bases, "base", "left").withColumn("head", F.slice(F.coalesce("base_opening", no_turns), F.lit(1), F.col("cut")))
    last, own = F.get("head", F.size("head") - 1), F.get("opening", F.col("cut") - 1)
    sums = ("f0", "f1", "sizes")
    facts = cuts.select(
        "conv_id",
        "cut",
        "head",
        F.size("head").cast("long").alias("h"),
        *[F.coalesce(last[c], nothing).alias(f"head_{c}") for c in sums],
        *[F.coalesce(own[c], nothing).alias(f"own_{c}") for c in sums],
    )
    length = F.col("h") + F.greatest(F.col("turns") - F.col("cut"), nothing)
    facts = stored(facts.join(pieces.drop("part").distinct(), "conv_id").withColumn("length", length), "cuts")

    row = ["depth", "ref", "ref2", "t0", "t1", "size", "sizes", "f0", "f1"]
    roots = facts.select("conv_id", "length", *[nothing.alias(c) for c in row])
    heads = facts.select("conv_id", "length", F.inline("head")).withColumnRenamed("n", "depth")
    # Turns after the cut move from place n to place n - cut + h.
    back = F.col("cut") - F.col("h")
    tails = numbered.join(pieces.drop("turns").join(facts.drop("head"), "conv_id"), ["part", "conv_id"]).filter("n > cut")
    for i, _, prime in PARTS:
        inverses = F.array(*[F.lit(pow(factor, -k, prime)).cast("long") for k in range(longest_head + 1)])
        move = F.get(inverses, back.cast("int"))
        own_part = F.pmod(F.col(f"f{i}") - F.col(f"own_f{i}"), F.lit(prime))
        tails = tails.withColumns(
            {f"t{i}": F.col(f"t{i}") * move % prime, f"f{i}": (F.col(f"head_f{i}") + own_part * move % prime) % prime}
        )
    sizes = F.col("head_sizes") + F.col("sizes") - F.col("own_sizes")
    tails = tails.withColumns({"depth": F.col("n") - back, "sizes": sizes}).select("conv_id", "length", *row)

    def joined(parts: list[Column]) -> Column:
        return F.shiftleft(parts[0], 31).bitwiseOR(parts[1])

    rows = roots.unionByName(heads).unionByName(tails)
    return stored(
        rows.select(
            "conv_id",
            "depth",
            "ref",
            "ref2",
            (F.col("sizes") - F.col("size")).alias("before"),
            "sizes",
            joined([F.col("f0"), F.col("f1")]).alias("f"),
            joined([F.pmod(F.col(f"f{i}") - F.col(f"t{i}"), F.lit(p)) for i, _, p in PARTS]).alias("g"),
            (F.col("depth") == F.col("length")).alias("is_end"),
        ),
        "rebuilt-turns",
    )


def _nodes(rows: DataFrame) -> DataFrame:
    same = ["g", "ref", "ref2"]
    return stored(
        rows.groupBy("depth", "f").agg(
            F.min("conv_id").alias("owner"),
            F.count(F.lit(1)).alias("members"),
            F.count_if("is_end").alias("ended"),
            F.max("before").alias("before"),
            *[F.min(c).alias(c) for c in same],
            *[F.max(c).alias(f"{c}_too") for c in same],
        ),
        "nodes",
    )


def conversation_trie(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Every distinct opening of the put-together conversations, as a trie node.

    A conversation is put together from the first `head` turns of the one whose
    id is `base` (all if it has fewer, none if it is absent), followed by its own
    turns after its first `head`. Both are expressions of conv_id; `head` is at
    most `longest_head`.

    Turns are ordered by `turn`, nulls first; turns that tie come in a fixed
    order of their contents. Null roles and texts count as empty, repeated rows
    as turns of their own; rows without a conv_id are left out, other columns
    are ignored. An empty table gives no rows.

    Returns per node: conv_id (its least member), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (code points of text that its
    subtree shares: for each node, those of its last turn for every member but
    one), and `ends`, the ids of the members that end here, ascending.
    """
    turns = _turns(conversations)
    for factor in FACTORS:
        rows = _rebuilt(turns, base, head, longest_head, factor)
        nodes = _nodes(rows)
        if nodes.filter("g <> g_too OR ref <> ref_too OR ref2 <> ref2_too").isEmpty():
            break
    else:
        raise ValueError("different conversations share a fingerprint with every factor")

    # Per conversation: the depth from which on it owns its nodes, the text
    # before that, who owns the node above, and whether it ends in a leaf.
    owners = nodes.groupBy("owner").agg(
        F.min(F.struct("depth", "before", "g")).alias("top"), F.max(F.when(F.col("members") == F.col("ended"), 1).otherwise(0)).alias("leaf")
    )
    tops = owners.select(
        F.col("owner").alias("conv_id"), F.col("top.depth").alias("owned_from"), F.col("top.before").alias("shared"), "leaf",
        (F.col("top.depth") - 1).alias("depth"), F.col("top.g").alias("f"),
    )
    above = nodes.select("depth", "f", F.col("owner").alias("above"))
    lengths = rows.filter("is_end").select("conv_id", F.col("depth").alias("length"), "sizes")
    facts = stored(
        lengths.join(look_up(tops, above, ["depth", "f"]).drop("depth", "f"), "conv_id", "left").select(
            "conv_id",
            "length",
            F.coalesce("owned_from", F.col("length") + 1).alias("owned_from"),
            F.coalesce("shared", "sizes").alias("shared"),
            F.coalesce("leaf", F.lit(0)).alias("leaf"),
            "above",
        ),
        "conversation-facts",
    )

    depth, owned_from = F.col("depth"), F.col("owned_from")
    members = look_up(rows.select("conv_id", "depth", "f", "before"), facts, ["conv_id"])
    found = members.groupBy("depth", "f").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(depth == owned_from, F.col("above")).when(depth > owned_from, F.col("conv_id"))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if((owned_from <= depth + 1) & (depth < F.col("length"))).alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"),
        F.sum(F.when(depth < owned_from, F.col("shared") - F.col("before")).otherwise(0)).alias("saved_tokens"),
    )
    ends = rows.filter("is_end").groupBy("depth", "f").agg(F.sort_array(F.collect_list("conv_id")).alias("ends"))
    return found.join(ends, ["depth", "f"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.array().cast("array<long>")).alias("ends"),
    )
