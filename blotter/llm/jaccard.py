"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

1. Deduplicate shingle sets, so any number of documents with the same set are processed as one.
2. Prune sets that have too many unshared shingles to reach the similarity threshold.
3. Sort each remaining set rarest token first. Matching sets must then share a prefix token.
4. Assign each prefix token an owner, the first set containing it, and route each set to the *group*
   of each such owner. A set is replicated once per near-duplicate cluster, not once per token.
5. Partition groups into bounded blocks. ``skip_join`` processes one *tile* (one or two blocks) at a
   time and returns one row per set, never pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import splitmix64, to_list_array
from blotter.llm.columns import PassthroughFrame, map_text_columns
from blotter.llm.shingles import count_unshared, set_digests, shingle_sets
from blotter.llm.skip_join import TILE_RESULT_SCHEMA, join_tile
from blotter.operators.components import connected_components
from blotter.operators.joins import equi_join, lookup_join, shuffle_join
from blotter.settings import Limit
from blotter.workspace import checkpoint

# Target number of sets per block. A large set counts once per 1,024 tokens.
SETS_PER_BLOCK = Limit("spark.blotter.jaccardBlockSets", 256)

_DOCUMENT_KEYS = ["key", "version"]
_SET_KEYS = ["digest", "second_digest"]
_DOCUMENT_SORT_KEY = "struct(key IS NULL AS unnamed, key, version)"

# A token is a shingle's frequency bucket followed by this many bits of its hash.
_HASH_BITS = 57

# Unshared shingles are counted in a sample of the hash range: this multiple of the fraction needed
# to prune a set. Unpruned sets continue to the join, so this affects only performance.
_PREFILTER_MARGIN = 1.6


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id`` (its cluster's smallest key).

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII lowercased; a
    shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent``. Shingles are compared by hash, so the result is exact barring hash collisions.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This evaluates
    every tile of a large cluster of distinct near duplicates, which takes quadratic time. Without
    it, tiles between already connected sets are skipped and such a cluster takes linear time.

    Null and blank texts have an empty set and no links. Texts are not truncated. Each row counts
    separately: duplicate rows link to each other, and a shared key alone creates no link. Null keys
    are included but sort last. Other columns are ignored, and empty input yields empty output.
    """
    texts = _wrap_documents(documents, key, text).rows.select(*_DOCUMENT_KEYS, "text")
    output_exprs = ["key", "size AS n_shingles", "leader.key AS component_id"]
    if count_links:
        output_exprs.append("n_links")
    clustered = _cluster_documents(texts, width, percent, count_links)
    return clustered.selectExpr(*output_exprs).withColumnRenamed("key", key)


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key per ``jaccard_join`` cluster, preserving all columns.

    Rows without words form singleton clusters and are always kept.
    """
    passthrough = _wrap_documents(documents, key, text)
    clustered = _cluster_documents(
        passthrough.rows.select(*_DOCUMENT_KEYS, "text"), width, percent, False
    )
    duplicates = checkpoint(
        clustered.filter("size > 0")
        .groupBy(
            *_DOCUMENT_KEYS, F.expr(f"leader <=> {_DOCUMENT_SORT_KEY} AS is_leader")
        )
        .count()
        .filter("count > 1 OR NOT is_leader")
    )
    deduped = lookup_join(
        passthrough.rows, duplicates, _DOCUMENT_KEYS, "left_anti", null_safe=True
    )
    if not (duplicate_leaders := duplicates.filter("is_leader")).isEmpty():
        leaders = lookup_join(
            passthrough.rows,
            duplicate_leaders,
            _DOCUMENT_KEYS,
            "left_semi",
            null_safe=True,
        )
        deduped = deduped.unionByName(leaders.dropDuplicates(_DOCUMENT_KEYS))
    return passthrough.restore(deduped, {})


def _wrap_documents(documents: DataFrame, key: str, text: str) -> PassthroughFrame:
    text_col = F.col(text).cast("string")
    return PassthroughFrame(
        documents, key=key, version=F.xxhash64(text_col), text=text_col
    )


def _cluster_documents(
    texts: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each row's ``size``, ``n_links`` and ``leader`` (its component's first document)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent within 1 to 100")

    def compute_signatures(column):
        shingles, sizes = shingle_sets(column, width)
        return (
            sizes,
            set_digests(shingles, sizes),
            set_digests(splitmix64(shingles), sizes),
        )

    schema = "size bigint, digest bigint, second_digest bigint"
    signatures = checkpoint(
        map_text_columns(texts, ["text"], schema, compute_signatures).drop("text")
    )
    sets = checkpoint(
        signatures.filter("size > 0")
        .groupBy(*_SET_KEYS, "size")
        .agg(
            F.expr(f"min({_DOCUMENT_SORT_KEY}) AS place"), F.expr("count(*) AS copies")
        )
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    token_sets = _ordered_sets(
        texts, _find_candidates(texts, sets, width, percent), width, percent
    )
    links = _find_links(token_sets, percent, count_links)

    link_counts = links.groupBy("set_no").agg(F.sum("links").alias("links"))
    linked = checkpoint(
        sets.join(_find_components(links).join(link_counts, "set_no"), "set_no", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            *_SET_KEYS,
            "place",
            "coalesce(component, set_no) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    leaders = linked.groupBy("component").agg(F.min("place").alias("leader"))
    assignments = lookup_join(linked, leaders, ["component"], sized_by=linked)
    assignments = assignments.select(*_SET_KEYS, "leader", "n_links")
    return lookup_join(
        signatures, assignments, _SET_KEYS, "left", sized_by=linked
    ).selectExpr(
        *_DOCUMENT_KEYS,
        "size",
        "coalesce(n_links, 0) AS n_links",
        f"coalesce(leader, {_DOCUMENT_SORT_KEY}) AS leader",
    )


def _find_candidates(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets that may share enough shingles to reach the ``percent`` threshold."""
    [(total_shingles,)] = sets.selectExpr("coalesce(sum(size), 0)").collect()
    fraction = min(1.0, _PREFILTER_MARGIN * max(100 - percent, 5) / 100)
    with_counts = sets.join(
        count_unshared(texts, width, fraction, total_shingles), "digest", "left"
    )
    candidates = with_counts.filter(
        f"100L * coalesce(unshared, 0) <= {100 - percent} * size"
    )
    return checkpoint(
        candidates.select("set_no", "size", "copies", "place.key", "place.version")
    )


def _ordered_sets(
    texts: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the candidates with their shared ``tokens`` (rarest first) and ``prefix`` length."""

    def hash_shingles(column):
        shingles, sizes = shingle_sets(column, width)
        return (to_list_array((shingles >> (64 - _HASH_BITS)).astype("int64"), sizes),)

    candidate_texts = lookup_join(
        texts,
        candidates.select("set_no", *_DOCUMENT_KEYS),
        _DOCUMENT_KEYS,
        null_safe=True,
    )
    hashed = map_text_columns(
        candidate_texts, ["text"], "shingles array<bigint>", hash_shingles
    )
    set_shingles = checkpoint(hashed.select("set_no", "shingles"))
    set_shingles = set_shingles.selectExpr("set_no", "explode(shingles) AS shingle")
    shared_shingles = set_shingles.groupBy("shingle").count().filter("count > 1")
    token_expr = f"shiftleft(bigint(log2(count)), {_HASH_BITS}) | shingle"
    prefix_expr = f"size(tokens) - ({percent} * size + 99) DIV 100 + 1"
    return checkpoint(
        shuffle_join(set_shingles, shared_shingles, ["shingle"])
        .groupBy("set_no")
        .agg(F.expr(f"sort_array(collect_set({token_expr})) AS tokens"))
        .join(candidates.drop(*_DOCUMENT_KEYS), "set_no")
        .withColumn("prefix", F.expr(prefix_expr))
        .filter("prefix > 0")
    )


def _find_links(token_sets: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Join each block with itself and the next, then evaluate any other tiles still required."""
    routes = _route_to_groups(token_sets)
    with_blocks = _assign_blocks(routes, ["owner"])
    if count_links:
        return _join_tiles(with_blocks, "sequence(0, blocks - 1)", token_sets, percent)
    adjacent_blocks = "sequence(greatest(block - 1, 0), least(block + 1, blocks - 1))"
    links = _join_tiles(with_blocks, adjacent_blocks, token_sets, percent)
    large_groups = with_blocks.filter("blocks > 2").select(*routes.columns)
    if large_groups.isEmpty():
        return links
    other_blocks = "sequence(IF(is_settled, 0, -settled_blocks), open_blocks - 1)"
    return links.union(
        _join_tiles(
            _reassign_blocks(large_groups, _find_components(links)),
            other_blocks,
            token_sets,
            percent,
        )
    )


def _route_to_groups(token_sets: DataFrame) -> DataFrame:
    """Return one row per set and group ``owner``, with the positions of that owner's tokens."""
    prefixes = token_sets.selectExpr(
        "set_no",
        "greatest(size(tokens) / 1024, 1) AS load",
        "posexplode(slice(tokens, 1, int(prefix))) AS (position, token)",
    )
    owners = prefixes.groupBy("token").agg(
        F.min("set_no").alias("owner"), F.count("*").alias("sets")
    )
    with_owners = shuffle_join(
        prefixes, owners.filter("sets > 1").drop("sets"), ["token"]
    )
    positions = F.collect_list("position").alias("owned")
    return checkpoint(with_owners.groupBy("owner", "set_no", "load").agg(positions))


def _assign_blocks(routes: DataFrame, group_keys: list[str]) -> DataFrame:
    """Hash-partition each group, adding its number of ``blocks`` and each set's ``block``."""
    blocks_expr = (
        f"ceil(sum(load) / {SETS_PER_BLOCK.value(routes.sparkSession)}) AS blocks"
    )
    with_counts = lookup_join(
        routes,
        checkpoint(routes.groupBy(*group_keys).agg(F.expr(blocks_expr))),
        group_keys,
    )
    return with_counts.withColumn(
        "block", F.expr("pmod(xxhash64(owner, set_no), blocks)")
    )


def _reassign_blocks(routes: DataFrame, components: DataFrame) -> DataFrame:
    """Reassign blocks, giving each group's current largest component negative block numbers."""
    labelled = lookup_join(routes, components, ["set_no"], "left")
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "set_no"))
    )
    largest_components = (
        labelled.groupBy("owner", "component")
        .count()
        .groupBy("owner")
        .agg(F.expr("max(struct(count, component)).component AS largest"))
    )
    flagged = lookup_join(labelled, checkpoint(largest_components), ["owner"])
    flagged = flagged.withColumn("is_settled", F.expr("component = largest"))
    with_blocks = _assign_blocks(flagged, ["owner", "is_settled"])
    block_counts = with_blocks.groupBy("owner").agg(
        F.expr("max(IF(is_settled, blocks, 0)) AS settled_blocks"),
        F.expr("max(IF(is_settled, 0, blocks)) AS open_blocks"),
    )
    pending = lookup_join(
        with_blocks, checkpoint(block_counts.filter("open_blocks > 0")), ["owner"]
    )
    return pending.withColumn("block", F.expr("IF(is_settled, -1 - block, block)"))


def _join_tiles(
    with_blocks: DataFrame, other_blocks: str, token_sets: DataFrame, percent: int
) -> DataFrame:
    """Join each set's block with every block in the SQL array expression ``other_blocks``."""
    sets = equi_join(with_blocks, token_sets, ["set_no"]).selectExpr(
        "*", f"explode({other_blocks}) AS other"
    )
    tiles = sets.selectExpr(
        "owner",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "int(block > other) AS side",
        "owned",
        *token_sets.columns,
    )
    by_tile = tiles.groupBy("owner", "low", "high")
    return checkpoint(
        by_tile.applyInArrow(lambda tile: join_tile(tile, percent), TILE_RESULT_SCHEMA)
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_no", "root")).toDF(
        "set_no", "component"
    )
