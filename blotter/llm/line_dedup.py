"""Corpus-wide line deduplication, by exact match or bounded edit distance.

Two lines within edit distance ``k`` become equal after deleting up to ``k`` characters from each,
so an equi-join on hashed deletion variants finds them. Most variants of a long line match nothing,
so they are pruned by deleting whole blocks first. The rest of the line is hashed into a *context*,
and the deleted blocks form its *core*. A core is split further only if another line has the same
context, until it is short enough for character-level deletions. This pruning loses no matches.

Each line is identified by ``place``, a struct that sorts in corpus order.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import bind, typed_literal
from blotter.llm.columns import PassthroughFrame
from blotter.operators.joins import equi_join, lookup_join, shuffle_join
from blotter.workspace import checkpoint

_DOCUMENT_KEYS = ["key", "version"]
_CORE_CHARS = 16
_NUM_BLOCKS = 16
_SPLIT_LINES_EXPR = r"split(text, '\n', -1)"


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``n_exact`` and ``n_near``.

    Lines are split on line feeds and ordered by ``key`` (nulls last), then by line number. A line
    is dropped if it equals an earlier one (``n_exact``), or else if it is within Levenshtein
    distance ``max_edits`` of an earlier one, kept or not, and both have at least ``min_chars``
    characters (``n_near``). The cost grows steeply with ``max_edits``.
    There is no maximum line length.

    Blank lines are kept and not counted, so null and empty texts are unchanged. Every row is
    returned. Rows with the same key and text are one document and get the same result; different
    texts with the same key are ordered by hash. Empty input yields empty output.
    """
    text_col = F.col(text).cast("string")
    passthrough = PassthroughFrame(
        documents, key=key, version=F.xxhash64(text_col), text=text_col
    )
    texts = passthrough.rows.select(*_DOCUMENT_KEYS, "text")
    first_occurrences = checkpoint(_find_first_occurrences(texts, max_edits, min_chars))
    line_flags = first_occurrences.selectExpr("place", "false AS is_near")
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidates(texts, first_occurrences), max_edits
        )
        line_flags = line_flags.union(near_duplicates.selectExpr("place", "true"))

    by_document = checkpoint(
        line_flags.groupBy("place.key", "place.version").agg(
            F.expr("collect_list(IF(is_near, NULL, place.line_no)) AS firsts"),
            F.expr("collect_set(IF(is_near, place.line_no, NULL)) AS near"),
        )
    )
    annotated = shuffle_join(
        passthrough.rows, by_document, _DOCUMENT_KEYS, "left", null_safe=True
    ).withColumns(
        {
            "lines": F.expr(f"coalesce({_SPLIT_LINES_EXPR}, array())"),
            "firsts": F.expr("coalesce(firsts, array())"),
            "near": F.expr("coalesce(near, array())"),
        }
    )
    blank_indices = f"array_compact(transform(lines, (line, no) -> IF({_is_blank('line')}, no, NULL)))"
    retained_indices = "sort_array(concat(array_except(firsts, near), blanks))"
    deduped_text = rf"array_join(transform({retained_indices}, no -> lines[no]), '\n')"
    output_exprs = {
        text: f"IF(text IS NULL, NULL, {deduped_text})",
        "n_lines": "size(lines) - size(blanks)",
        "n_exact": "size(lines) - size(blanks) - size(firsts)",
        "n_near": "size(near)",
    }
    return passthrough.restore(
        annotated.withColumn("blanks", F.expr(blank_indices)), output_exprs
    )


def _is_blank(line: str) -> str:
    return rf"(ascii({line}) <= 32 AND {line} RLIKE '^\\s*\\z')"


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each distinct line's first ``place`` and top-level ``contexts``; no text is shuffled."""
    contexts = [
        _block_deletion_exprs("0L", "line", *edit, max_edits + 1)[0]
        for edit in _enumerate_block_edits(max_edits, max_edits + 1)
    ]
    lines = texts.selectExpr(
        *_DOCUMENT_KEYS, f"posexplode({_SPLIT_LINES_EXPR}) AS (line_no, line)"
    )
    return (
        lines.filter(f"NOT {_is_blank('line')}")
        .selectExpr("*", "length(line) AS chars")
        .selectExpr(
            "struct(key IS NULL AS unnamed, key, version, line_no) AS place",
            "xxhash64(line) AS digest",
            "xxhash64(1, line) AS second_digest",
            f"IF(chars >= {min_chars}, array({', '.join(contexts)}), NULL) AS contexts",
        )
        .groupBy("digest", "second_digest")
        .agg(F.min("place").alias("place"), F.first("contexts").alias("contexts"))
        .select("place", "contexts")
    )


def _find_candidates(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for lines that share a context with another line."""
    contexts = first_occurrences.selectExpr("place", "explode(contexts) AS context")
    shared_contexts = checkpoint(
        contexts.groupBy("context").count().filter("count > 1").select("context")
    )
    candidate_positions = checkpoint(
        lookup_join(contexts, shared_contexts, ["context"], "left_semi")
        .groupBy("place.key", "place.version")
        .agg(F.collect_set("place").alias("wanted"))
    )
    return checkpoint(
        lookup_join(texts, candidate_positions, _DOCUMENT_KEYS, null_safe=True)
        .selectExpr(f"{_SPLIT_LINES_EXPR} AS lines", "wanted")
        .selectExpr("lines", "explode(wanted) AS place")
        .selectExpr("place", "lines[place.line_no] AS line")
        .dropDuplicates(["place"])
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line.

    Smaller distances run first, since a close pair would match on many variants at a larger one.
    """
    lines = candidates.withColumn("is_open", F.lit(True))
    duplicates = _find_duplicates_within_distance(lines, 1)
    for distance in range(2, max_edits + 1):
        duplicates = checkpoint(duplicates)
        flagged = candidates.join(
            duplicates.withColumn("is_open", F.lit(False)), "place", "left"
        )
        duplicates = duplicates.union(
            _find_duplicates_within_distance(checkpoint(flagged.fillna(True)), distance)
        )
    return duplicates


def _find_duplicates_within_distance(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each ``is_open`` line within ``max_edits`` of an earlier line.

    Lines that produce the same variant by deleting the same positions (their ``shape``) are
    interchangeable as matches for any other line. Only the earliest is joined against, so the join
    fan-out per variant is bounded by the core length, however many lines share it.
    """
    variants = _character_deletions(_shorten_cores(lines, max_edits), max_edits)
    variant_index = (
        variants.groupBy("variant", "shape")
        .agg(F.min("place").alias("earlier"))
        .drop("shape")
    )
    probes = variants.filter("is_open")
    pairs = shuffle_join(
        probes, variant_index, ["variant"], condition="earlier < place"
    )
    pairs = checkpoint(pairs.select("place", "earlier").distinct())
    earlier_lines = lines.selectExpr("place AS earlier", "line AS earlier_line")
    line_pairs = equi_join(
        shuffle_join(pairs, earlier_lines, ["earlier"]), lines, ["place"]
    )
    return (
        line_pairs.filter(_is_within_edit_distance("line", "earlier_line", max_edits))
        .select("place")
        .distinct()
    )


def _is_within_edit_distance(line: str, other: str, max_edits: int) -> str:
    """Build the SQL check, trimming common affixes as Spark's bounded Levenshtein is quadratic."""
    next_length = "same + shiftleft(1, bit)"
    prefix_length = f"""aggregate(
        sequence(int(log2(length(pair[0]) + 1)), 0), 0,
        (same, bit) -> IF(left(pair[0], {next_length}) = left(pair[1], {next_length}), {next_length}, same))"""
    trim_and_reverse = bind(
        "same", prefix_length, "transform(pair, one -> reverse(substr(one, same + 1)))"
    )
    trimmed_pair = bind(
        "pair",
        bind("pair", f"array({line}, {other})", trim_and_reverse),
        trim_and_reverse,
    )
    return bind(
        "pair", trimmed_pair, f"levenshtein(pair[0], pair[1], {max_edits}) >= 0"
    )


def _shorten_cores(lines: DataFrame, max_edits: int) -> DataFrame:
    """Split cores until short. Those just over the limit are also kept whole, so no match is lost."""
    limit = max(_CORE_CHARS, 4 * max_edits)
    num_blocks = max(_NUM_BLOCKS // max_edits, 4 * max_edits)
    has_match = "any(is_even) AND min(place) < max(IF(is_open, place, NULL)) AS is_met"
    cores = lines.selectExpr(
        "place", "is_open", "0L AS context", "0L AS shape", "line AS core"
    )
    short_cores = []
    while True:
        short_cores.append(cores.filter(f"length(core) <= {limit + max_edits}"))
        long_cores = cores.filter(f"length(core) > {limit}")
        if long_cores.isEmpty():
            return reduce(DataFrame.union, short_cores)
        variants = _block_deletions(long_cores, max_edits, num_blocks)
        matched = checkpoint(
            variants.groupBy("context").agg(F.expr(has_match)).filter("is_met")
        )
        cores = checkpoint(
            lookup_join(
                variants.select(*cores.columns), matched, ["context"], "left_semi"
            )
        )


def _enumerate_block_edits(
    max_edits: int, num_blocks: int
) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Return every combination of edited block indices and their possible length deltas.

    The shorter line of a pair is split into evenly sized blocks. The other line is identical
    outside the edited blocks, each of which differs in length by its delta.
    """
    length_deltas = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits and sum(deltas) >= 0
    ]
    return list(product(combinations(range(num_blocks), max_edits), length_deltas))


def _block_deletion_exprs(
    context: str, core: str, block_indices, deltas, num_blocks: int
) -> tuple[str, str]:
    """Build SQL for the new context and core after deleting blocks from a core of length ``chars``."""
    base_length = " - ".join(["bigint(chars)", *(f"({delta})" for delta in deltas)])
    context_parts = []
    core_parts = []
    prev_end = "0"
    shift = "0"
    for block, delta in zip(block_indices, deltas, strict=True):
        start = f"int(({base_length}) * {block} DIV {num_blocks} + {shift})"
        shift = f"{shift} + ({delta})"
        end = f"int(({base_length}) * ({block} + 1) DIV {num_blocks} + {shift})"
        context_parts += [
            str(block),
            f"substr({core}, {prev_end} + 1, {start} - {prev_end})",
        ]
        core_parts.append(f"substr({core}, {start} + 1, {end} - {start})")
        prev_end = end
    context_parts.append(f"substr({core}, {prev_end} + 1)")
    new_context = f"xxhash64({context}, {base_length}, {', '.join(context_parts)})"
    return new_context, f"concat({', '.join(core_parts)})"


def _block_deletions(cores: DataFrame, max_edits: int, num_blocks: int) -> DataFrame:
    block_edits = typed_literal(
        _enumerate_block_edits(max_edits, num_blocks), "array<array<array<int>>>"
    )
    block_indices, deltas = (
        [f"cut[{part}][{edit}]" for edit in range(max_edits)] for part in (0, 1)
    )
    context, core = _block_deletion_exprs(
        "context", "core", block_indices, deltas, num_blocks
    )
    with_length = cores.selectExpr("*", "length(core) AS chars")
    return with_length.selectExpr(
        "*", f"posexplode({block_edits}) AS (cut_no, cut)"
    ).withColumns(
        {
            "context": F.expr(context),
            "core": F.expr(core),
            "shape": F.expr("xxhash64(shape, cut_no)"),
            "is_even": F.expr(" AND ".join(f"{delta} = 0" for delta in deltas)),
        }
    )


def _character_deletions(cores: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants with up to ``max_edits`` deletions, right to left; position 0 is a no-op."""
    variants = cores.withColumn("position", F.expr("length(core) + 1"))
    deletion_expr = F.expr("IF(position = 0, core, overlay(core, '', position, 1))")
    for _ in range(max_edits):
        positions = F.expr("explode(sequence(0, greatest(position - 1, 0)))")
        variants = variants.withColumn("position", positions)
        variants = variants.withColumns(
            {"core": deletion_expr, "shape": F.xxhash64("shape", "position")}
        )
    return variants.selectExpr(
        "place", "is_open", "shape", "xxhash64(context, core) AS variant"
    )
