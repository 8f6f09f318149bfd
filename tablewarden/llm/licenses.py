"""License detection: compare passages with license templates using the Dice coefficient over word bigrams.

Templates are embedded in the query plan as literals, so the scan is a single pass of built-in functions with no join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm.documents import sql_let, read_table, prepare_texts
from tablewarden.llm.license_templates import TEMPLATES

# Mark sentence boundaries with a tab. A boundary requires a following uppercase letter, so "v. 2.0" is not split.
_SENTENCE_MARKED_SQL = (
    r"regexp_replace(replace(text, '\t', ' '), r'[.!?] +(?=\p{Lu})', '\t')"
)
_NORMALISED_TEXT_SQL = rf"replace(regexp_replace(lower({_SENTENCE_MARKED_SQL}), r'[^\p{{L}}\p{{N}}\n\t ]+', ' '), 'licence', 'license')"

# Skip a line's only sentence and single-line paragraphs: both duplicate the line, which is already compared.
_PASSAGES_SQL = r"""concat(
    flatten(transform(lines, (line, i) -> transform(
        IF(contains(line, '\t'), split(line, '\t'), array()),
        passage -> struct('sentence' AS scope, i + 1 AS number, passage AS passage)))),
    transform(lines, (passage, i) -> struct('line' AS scope, i + 1 AS number, passage AS passage)),
    filter(
        transform(paragraphs, (passage, i) -> struct('paragraph' AS scope, i + 1 AS number, passage AS passage)),
        paragraph -> contains(paragraph.passage, '\n')),
    IF(size(paragraphs) > 1, array(struct('text' AS scope, 1 AS number, plain AS passage)), array()))"""

_BIGRAMS_SQL = """IF(size(words) < 2, array(),
    array_distinct(transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))))"""

_EMPTY_RUNS_SQL = """CAST(struct(array(), array()) AS struct<
    runs array<struct<scope string, number int, pairs array<string>>>,
    found array<struct<best struct<negated_dice double, license string, scope string, number int>, stop int>>>)"""


def license_scan(spark: SparkSession, source: str, min_dice: float = 0.8) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, source), min_dice=min_dice)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return one row per document with its best ``license`` and ``dice``, all ``licenses`` and the ``matches``.

    Text is lowercased and split into alphanumeric words, and "licence" is normalized to "license". To detect licenses
    inside long documents, every sentence, line, paragraph, run of paragraphs and the full text is scored as a passage.
    A passage matches its highest-scoring template if the score is at least ``min_dice``; ties are broken by name.
    Matches are sorted best first and identify the passage by ``scope`` and ``number``: a sentence uses its line number
    and a run uses its first paragraph. When overlapping runs match the same license, only the best is listed.

    A document with no match, such as a null, empty or single-word text, gets a null ``license`` and empty arrays.
    """
    template_bigrams = [
        (name, extract_bigrams(text))
        for name, variants in templates.items()
        for text in variants
    ]
    if (
        not 0 < min_dice <= 1
        or not template_bigrams
        or not all(bigrams for _, bigrams in template_bigrams)
    ):
        raise ValueError(
            "a scan needs templates of two words or more, and a coefficient in (0, 1]"
        )
    best_match_sql = sql_let(
        _best_match_sql(template_bigrams, min_dice),
        words=_split_words_sql("p.passage"),
        pairs=_BIGRAMS_SQL,
    )
    sorted_matches_sql = sql_let(
        f"sort_array(concat(array_compact(transform({_PASSAGES_SQL}, p -> {best_match_sql})), {_paragraph_run_matches_sql(template_bigrams, min_dice)}))",
        lines=r"split(plain, '\n')",
        paragraphs=r"split(plain, r'\n *+\n[ \n]*')",
    )
    max_size_sql = sql_let(
        _max_match_size_sql(template_bigrams, min_dice),
        words=_split_words_sql("plain"),
        pairs=_BIGRAMS_SQL,
    )
    matches_sql = sql_let(
        f"IF(widest IS NULL, array(), {sorted_matches_sql})",
        plain=_NORMALISED_TEXT_SQL,
        widest=max_size_sql,
    )
    match_struct_sql = "struct(m.license AS license, -m.negated_dice AS dice, m.scope AS scope, m.number AS number)"
    return (
        prepare_texts(docs)
        .selectExpr(
            "doc_id", f"transform({matches_sql}, m -> {match_struct_sql}) AS matches"
        )
        .selectExpr(
            "doc_id",
            "get(matches, 0).license AS license",
            "get(matches, 0).dice AS dice",
            "sort_array(array_distinct(matches.license)) AS licenses",
            "matches",
        )
    )


def extract_bigrams(text: str) -> set[str]:
    """Return a template's word bigrams, using the same normalization as for documents."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return {f"{first} {second}" for first, second in pairwise(words)}


def _max_match_size_sql(
    template_bigrams: Sequence[tuple[str, set[str]]], min_dice: float
) -> str:
    """Build SQL for the maximum bigram count of a matching passage, or null if no passage can match.

    ``pairs`` holds the full text's bigrams. The best possible passage contains only those shared with a template.
    """

    def meets_threshold_sql(n_shared: str) -> str:
        return f"2 * {n_shared} / ({n_shared} + size(t.pairs)) >= {min_dice}D"

    can_match_sql = f"{meets_threshold_sql('size(common)')} AND {meets_threshold_sql('size(array_intersect(common, t.pairs))')}"
    max_template_size_sql = f"array_max(transform({_template_array_sql(template_bigrams)}, t -> IF({can_match_sql}, size(t.pairs), NULL)))"
    return sql_let(
        f"ceil({max_template_size_sql} * {2 / min_dice - 1}D)",
        common=_shared_bigrams_sql(template_bigrams),
    )


def _paragraph_run_matches_sql(
    template_bigrams: Sequence[tuple[str, set[str]]], min_dice: float
) -> str:
    """Build SQL that matches runs of two or more consecutive ``paragraphs``, excluding the full text.

    A single pass tracks the runs ending at each paragraph until they exceed ``widest`` bigrams. Each run contains the
    bigrams of the next shorter run and is pruned if it adds none, which bounds the run count even for repetitive text.
    """
    extended_runs_sql = "transform(so_far.runs, r -> struct(r.scope, r.number, array_union(r.pairs, added) AS pairs))"
    new_run_sql = "array(struct('paragraphs' AS scope, n AS number, own AS pairs))"
    scored_runs_sql = f"transform(runs, p -> struct({sql_let(_best_match_sql(template_bigrams, min_dice), pairs='p.pairs')} AS best, n AS stop))"
    merge_sql = sql_let(
        f"struct(runs AS runs, concat(so_far.found, filter({scored_runs_sql}, f -> f.best IS NOT NULL)) AS found)",
        words="worded[n - 1]",
        own=_BIGRAMS_SQL,
        added="concat(own, array_compact(array(concat(try_element_at(get(worded, n - 2), -1), ' ', get(words, 0)))))",
        fitting=f"filter(concat({extended_runs_sql}, {new_run_sql}), r -> size(r.pairs) <= widest)",
        runs="filter(fitting, (r, k) -> NOT size(r.pairs) <=> size(get(fitting, k + 1).pairs))",
    )

    def sort_key_sql(run: str) -> str:
        return f"array({run}.best.negated_dice, {run}.stop - {run}.best.number, {run}.stop)"

    overlaps_sql = "o.best.license = f.best.license AND o.best.number <= f.stop AND f.best.number <= o.stop"
    has_better_overlap_sql = f"exists(found, o -> {overlaps_sql} AND {sort_key_sql('o')} < {sort_key_sql('f')})"
    is_run_sql = (
        "f.stop > f.best.number AND f.stop - f.best.number + 1 < size(paragraphs)"
    )
    return sql_let(
        f"transform(filter(found, f -> {is_run_sql} AND NOT {has_better_overlap_sql}), f -> f.best)",
        worded=f"transform(paragraphs, paragraph -> {_split_words_sql('paragraph')})",
        found=f"aggregate(sequence(1, size(worded)), {_EMPTY_RUNS_SQL}, (so_far, n) -> {merge_sql}).found",
    )


def _best_match_sql(
    template_bigrams: Sequence[tuple[str, set[str]]], min_dice: float
) -> str:
    """Build SQL for the template that best matches passage ``p`` with bigrams ``pairs``, or null if none matches.

    A passage's overlap with a template is bounded by the template's size and by its overlap with the union of all
    templates. Templates that cannot reach ``min_dice`` under these bounds are skipped.
    """
    min_template_size = min(len(bigrams) for _, bigrams in template_bigrams)

    def dice_sql(n_shared: str, n_template: str | int = "size(t.pairs)") -> str:
        return f"2 * {n_shared} / (size(pairs) + {n_template})"

    candidates_sql = f"filter({_template_array_sql(template_bigrams)}, t -> {dice_sql('least(size(common), size(t.pairs))')} >= {min_dice}D)"
    scored_sql = f"""transform({candidates_sql}, t -> struct(
        -({dice_sql("size(array_intersect(common, t.pairs))")}) AS negated_dice,
        t.license AS license, p.scope AS scope, p.number AS number))"""
    best_sql = f"array_min(filter({scored_sql}, m -> -m.negated_dice >= {min_dice}D))"
    return sql_let(
        f"IF({dice_sql('size(common)', min_template_size)} >= {min_dice}D, {best_sql}, NULL)",
        common=_shared_bigrams_sql(template_bigrams),
    )


def _split_words_sql(passage_sql: str) -> str:
    return rf"array_remove(split(replace(replace({passage_sql}, '\n', ' '), '\t', ' '), ' '), '')"


def _shared_bigrams_sql(template_bigrams: Sequence[tuple[str, set[str]]]) -> str:
    vocabulary_sql = ", ".join(
        f"'{bigram}'"
        for bigram in sorted(set().union(*(bigrams for _, bigrams in template_bigrams)))
    )
    return f"filter(pairs, pair -> pair IN ({vocabulary_sql}))"


def _template_array_sql(template_bigrams: Sequence[tuple[str, set[str]]]) -> str:
    structs_sql = ", ".join(
        f"struct({_sql_string_literal(name)} AS license, {_sql_array_literal(bigrams)} AS pairs)"
        for name, bigrams in template_bigrams
    )
    return f"array({structs_sql})"


def _sql_array_literal(bigrams: Iterable[str]) -> str:
    """Build an array that Spark constant-folds from one string, which parses much faster than a literal per element."""
    return f"split('{','.join(sorted(bigrams))}', ',')"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
