"""Remove lines that recur across documents, even when they vary in names, dates or numbers.

Lines are parsed like log messages, with a fixed-depth tree (He et al., "Drain", 2017). Obviously
variable tokens are masked, then the token count and the leading tokens select a leaf. Similar lines
in a leaf form a template whose differing positions are variable fields.

Leaf sizes can be arbitrarily skewed, so no task scans a whole leaf. Lines are split into sections,
and a line is compared only with the most frequent line that has the same tokens in one of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr, inline, struct, xxhash64
from xxhash import xxh3_64_intdigest

from ledgermill.functions import named_columns
from ledgermill.llm.shingles import Similarity
from ledgermill.llm.spreading import salted_join, with_group_totals
from ledgermill.llm.texts import (
    unique_column_name,
    utf8_bytes,
    with_computed_columns,
    hash_words,
)
from ledgermill.operators.joins import lookup_join
from ledgermill.session import materialize, materialize_with_cleanup

WILDCARD = b"<*>"

_VARIABLE = re.compile(rb"[0-9@/]")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_LINES_SCHEMA = """
    lines array<struct<line_no: int, position: int, leaf: bigint, shape: bigint, tokens: binary>>
"""
_RUNS_SCHEMA = "runs array<struct<run: bigint, line_nos: array<int>>>"
_LOCATION_COLUMNS = ("doc_id", "text_hash", "line_no")


def _hash_tokens(tokens: list[bytes], seed: int = 0) -> int:
    return xxh3_64_intdigest(b" ".join(tokens), seed) - (1 << 63)


@dataclass(frozen=True)
class TemplateTree:
    """Line parser and the thresholds at which a template counts as recurring.

    Attributes:
        leading_tokens: Number of tree levels below the token count.
        min_similarity: Minimum fraction of positions in which a line must match its template's
            representative line.
        sections: Number of parts the remaining tokens are split into. Similar lines that differ in
            fewer positions than this, ignoring masked tokens, always have a section in common.
        min_documents: Minimum number of distinct texts (at least two) a template must occur in.
            Exact duplicate documents count once, as they are better removed at document level.
        passage_tokens: A line or a run of consecutive lines (ignoring blank ones) with more tokens
            than this is a *passage*. No two texts share one by chance, so it counts as recurring
            as soon as a second text has identical lines, ignoring masked tokens.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.7
    sections: int = 4
    min_documents: int = 5
    passage_tokens: int = 50

    def tokens(self, line: bytes) -> list[bytes]:
        """Tokenize a line, masking numbers, addresses and paths unless no word would remain."""
        tokens = line.split()
        if _VARIABLE.search(line):
            masked = [
                WILDCARD if _VARIABLE.search(token) else token for token in tokens
            ]
            if any(map(_LETTER.search, masked)):
                return masked
        return tokens

    def parse(self, text: bytes) -> tuple:
        """Parse each non-blank line into its number, non-blank index, leaf, hash and token hashes."""
        lines = []
        for line_no, line in enumerate(text.split(b"\n")):
            if tokens := self.tokens(line):
                leaf = _hash_tokens(tokens[: self.leading_tokens], seed=len(tokens))
                token_hashes = hash_words(tokens).astype(np.uint16).tobytes()
                lines.append(
                    (line_no, len(lines), leaf, _hash_tokens(tokens), token_hashes)
                )
        return (lines,)

    def compare(self, left: bytes, right: bytes) -> tuple:
        """Return the positions in which two parsed lines differ, or None if they are not similar."""
        if len(left) != len(right):
            return (None,)
        matches = np.frombuffer(left, np.uint16) == np.frombuffer(right, np.uint16)
        return (
            np.flatnonzero(~matches) if matches.mean() >= self.min_similarity else None,
        )

    def runs(self, lines: list[dict]) -> tuple:
        """Return the hash and line numbers of the shortest passages starting or ending at each line.

        They cover every longer passage, so texts that share one share these for all of its lines.
        """
        by_position = {line["position"]: line for line in lines}
        runs = []
        for _, group in groupby(
            enumerate(sorted(by_position)), lambda pair: pair[1] - pair[0]
        ):
            consecutive_lines = [by_position[position] for _, position in group]
            shapes = [b"%d" % line["shape"] for line in consecutive_lines]
            line_nos = [line["line_no"] for line in consecutive_lines]
            token_offsets = list(
                accumulate((line["n_tokens"] for line in consecutive_lines), initial=0)
            )
            spans = set()
            for boundary, offset in enumerate(token_offsets):
                spans.add(
                    (
                        boundary,
                        bisect_right(token_offsets, offset + self.passage_tokens),
                    )
                )
                spans.add(
                    (
                        bisect_left(token_offsets, offset - self.passage_tokens) - 1,
                        boundary,
                    )
                )
            runs += [
                (_hash_tokens(shapes[start:end]), line_nos[start:end])
                for start, end in sorted(spans)
                if start >= 0 and end <= len(consecutive_lines)
            ]
        return (runs,)


def _match_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Match each ``shape`` to a similar, more frequent ``template``, if any, with the differing ``fields``."""
    shapes = lines.groupBy("leaf", "shape", "tokens").agg(
        *named_columns(frequency="count(*)")
    )
    n_trailing_tokens = f"greatest(length(tokens) div 2 - {tree.leading_tokens}, 0)"
    bounds = [
        f"int(2 * ({tree.leading_tokens} + {n_trailing_tokens} * {n} div {tree.sections}))"
        for n in range(tree.sections + 1)
    ]
    section_keys = (
        f"xxhash64(leaf, {n}, substring(tokens, {bounds[n]} + 1, {bounds[n + 1]} - {bounds[n]}))"
        for n in range(tree.sections)
    )
    candidates = with_group_totals(
        shapes.selectExpr("*", f"explode(array({', '.join(section_keys)})) AS section"),
        key="section",
        spread_by="shape",
        having="n_shapes > 1",
        n_shapes="count(*)",
        model="max(struct(frequency, shape, tokens))",
    ).filter("model.shape != shape")
    return (
        with_computed_columns(
            candidates, "fields array<bigint>", tree.compare, "tokens", "model.tokens"
        )
        .filter("fields IS NOT NULL")
        .groupBy("shape")
        .agg(
            *named_columns(
                best="max(struct(model.frequency, model.shape AS template, fields))"
            )
        )
        .select("shape", "best.template", "best.fields")
    )


def _find_shared_passages(shared_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the shared lines that belong to a passage occurring in full in multiple texts."""
    lines_per_text = (
        shared_lines.groupBy("doc_id", "text_hash")
        .agg(
            *named_columns(
                lines="collect_list(struct(position, line_no, shape, n_tokens))",
                n_tokens="sum(n_tokens)",
            )
        )
        .filter(col("n_tokens") > tree.passage_tokens)
    )
    runs_per_text = with_computed_columns(
        lines_per_text, _RUNS_SCHEMA, tree.runs, "lines"
    )
    runs = materialize(runs_per_text.select("doc_id", "text_hash", inline("runs")))
    shared_runs = _find_shared_keys(runs, "run", "struct(doc_id, text_hash, line_nos)")
    return (
        salted_join(runs, shared_runs, "run", spread_by="doc_id")
        .selectExpr("*", "posexplode(line_nos) AS (n, line_no)")
        .selectExpr(
            *_LOCATION_COLUMNS,
            "xxhash64(run, n) AS template",
            "n_documents",
            "struct(first.doc_id, first.text_hash, first.line_nos[n] AS line_no) AS first",
        )
    )


def _find_shared_keys(df: DataFrame, key: str, location_expr: str) -> DataFrame:
    """Return each ``key`` found in multiple distinct texts, with ``n_documents`` and its ``first`` location."""
    return (
        df.groupBy(key, "text_hash")
        .agg(*named_columns(first=f"min({location_expr})"))
        .groupBy(key)
        .agg(*named_columns(n_documents="count(*)", first="min(first)"))
        .filter("n_documents > 1")
    )


def _find_recurring_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line of a recurring template, with its document count and ``first`` occurrence.

    A line flagged ``is_passage`` is listed as a separate template for each passage containing it.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    parsed = with_computed_columns(texts, _LINES_SCHEMA, tree.parse, utf8_bytes("text"))
    lines = materialize(parsed.select("doc_id", "text_hash", inline("lines")))
    is_shared_expr = "min(text_hash) != max(text_hash)"
    shared_leaf_lines = materialize(
        with_group_totals(
            lines, "leaf", "doc_id", "is_shared", is_shared=is_shared_expr
        )
    )
    template_matches = _match_templates(shared_leaf_lines, tree)
    templated_lines = materialize(
        salted_join(
            shared_leaf_lines, template_matches, "shape", "doc_id", "left"
        ).selectExpr(
            *_LOCATION_COLUMNS,
            "position",
            "shape",
            "length(tokens) div 2 AS n_tokens",
            "coalesce(template, shape) AS template",
            "fields",
        )
    )
    location_expr = f"struct({', '.join(_LOCATION_COLUMNS)})"
    shared_templates = _find_shared_keys(templated_lines, "template", location_expr)
    shared_lines = materialize(
        salted_join(templated_lines, shared_templates, "template", spread_by="doc_id")
    )
    frequent_lines = shared_lines.filter(
        col("n_documents") >= tree.min_documents
    ).selectExpr(
        *_LOCATION_COLUMNS,
        "template",
        "n_documents",
        "first",
        "fields",
        "false AS is_passage",
    )
    passage_lines = _find_shared_passages(shared_lines, tree).selectExpr(
        "*", "NULL AS fields", "true AS is_passage"
    )
    recurring_lines = frequent_lines.unionByName(passage_lines)
    return recurring_lines.selectExpr("*", f"first <=> {location_expr} AS is_first")


def _join_as_struct(
    docs: DataFrame, annotations_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join annotations to ``docs`` as one struct column. Return the result and that column's name."""
    struct_col = unique_column_name(docs, "finding")
    struct_df = annotations_df.select(struct("*").alias(struct_col)).hint(
        "shuffle_hash"
    )
    join_condition = expr(
        f"doc_id <=> {struct_col}.doc_id AND xxhash64(text) = {struct_col}.text_hash"
    )
    return docs.join(struct_df, join_condition, how), struct_col


def _join_remaining_lines(lines: list[bytes], dropped_line_nos: set[int]) -> bytes:
    return b"\n".join(
        line for line_no, line in enumerate(lines) if line_no not in dropped_line_nos
    )


def _find_near_duplicate_texts(
    docs: DataFrame, found: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find texts that, with their passages kept, are near duplicates of one passage's source.

    A passage's source is the first document containing it. The two must match whether or not the
    source keeps the passages that it has from other documents.
    """

    def is_near_duplicate(candidate: dict, source: dict) -> tuple:
        candidate_text = _join_remaining_lines(
            candidate["text"].split(b"\n"), set(candidate["frequent"])
        )
        lines = source["text"].split(b"\n")
        frequent = set(source["frequent"])
        variants = {
            _join_remaining_lines(lines, frequent),
            _join_remaining_lines(lines, frequent.union(source["passages"])),
        }
        return (all(similarity.links(candidate_text, variant) for variant in variants),)

    join_keys = ["doc_id", "text_hash"]
    pairs = found.selectExpr(
        "struct(doc_id, text_hash) AS copy", "explode(holders) AS holder"
    )
    pairs = pairs.filter("holder.doc_id < copy.doc_id")
    paired_ids = pairs.selectExpr(
        "explode(array(copy.doc_id, holder.doc_id)) AS doc_id"
    ).distinct()
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), utf8_bytes("text").alias("text")
    )
    paired_texts = materialize(
        lookup_join(
            texts, materialize(paired_ids), ["doc_id"], "left_semi", skewed=False
        )
        .dropDuplicates(join_keys)
        .join(found.hint("shuffle_hash"), join_keys, "left")
        .selectExpr(
            "struct(doc_id, text_hash) AS key",
            "struct(text, nvl(frequent, array()) AS frequent, nvl(passages, array()) AS passages)"
            " AS content",
        )
    )
    pairs = salted_join(
        pairs, paired_texts.toDF("holder", "original"), "holder", spread_by="copy"
    )
    pairs = pairs.join(paired_texts.toDF("copy", "content").hint("merge"), "copy")
    compared_pairs = with_computed_columns(
        pairs, "is_linked boolean", is_near_duplicate, "content", "original"
    )
    return compared_pairs.filter("is_linked").select("copy").distinct()


def _find_lines_to_drop(
    docs: DataFrame,
    tree: TemplateTree,
    keep_first: bool,
    near_copies: Similarity | None,
) -> DataFrame:
    """Return the ``dropped`` line numbers for each affected text."""
    aggregations = named_columns(
        frequent="collect_set(line_no) FILTER (WHERE NOT is_passage)",
        passages="collect_set(line_no) FILTER (WHERE is_passage)",
        holders="collect_set(struct(first.doc_id, first.text_hash)) FILTER (WHERE is_passage)",
    )
    droppable_lines = _find_recurring_lines(docs, tree).filter(
        "NOT is_first" if keep_first else "true"
    )
    lines_per_text = droppable_lines.groupBy("doc_id", "text_hash").agg(*aggregations)
    dropped_expr = "array_union(frequent, passages)"
    if near_copies:
        lines_per_text = materialize(lines_per_text)
        near_duplicates = materialize(
            _find_near_duplicate_texts(docs, lines_per_text, near_copies)
        ).hint("shuffle_hash")
        join_condition = expr("doc_id = copy.doc_id AND text_hash = copy.text_hash")
        lines_per_text = lines_per_text.join(near_duplicates, join_condition, "left")
        dropped_expr = f"IF(copy IS NULL, {dropped_expr}, frequent)"
    return lines_per_text.selectExpr(
        "doc_id", "text_hash", f"{dropped_expr} AS dropped"
    )


def _remove_lines(text: bytes | None, found: dict | None) -> tuple:
    if text is None:
        return None, 0, []
    lines = text.split(b"\n") if text else []
    dropped_line_nos = set(found["dropped"] if found else ())
    return (
        _join_remaining_lines(lines, dropped_line_nos).decode(errors="replace"),
        len(lines),
        sorted(dropped_line_nos),
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    near_copies: Similarity | None = None,
) -> DataFrame:
    """Add ``clean_text``, ``n_lines`` and ``dropped_lines`` to ``docs`` (``doc_id, text``).

    Lines matching a recurring template are dropped and listed by 0-based line number. With
    ``keep_first``, each template's first line in the document with the smallest id is kept, so that
    no content is removed from the corpus entirely.

    A near duplicate no longer resembles its original once its passages are dropped. If near
    duplicates are removed downstream, pass that step's similarity as ``near_copies``: a text keeps
    its passages if it then matches the first document containing one of them, since the whole text
    will be removed later.

    Long lines are not truncated, and blank lines are kept. A null text stays null and has no
    lines. Duplicate rows count once and get identical results. A null id sorts first.
    """
    find_lines_to_drop = partial(
        _find_lines_to_drop, docs, tree, keep_first, near_copies
    )
    joined, struct_col = _join_as_struct(
        docs, materialize_with_cleanup(docs.sparkSession, find_lines_to_drop), "left"
    )
    schema = "clean_text string, n_lines bigint, dropped_lines array<int>"
    text = col("text").cast("binary")
    return with_computed_columns(joined, schema, _remove_lines, text, struct_col).drop(
        struct_col
    )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``template`` and ``n_documents`` for the lines :func:`drop_recurring_lines` drops.

    Variable fields are rendered as ``<*>``.
    """

    def render_template(
        text: bytes, line_no: int, field_positions: np.ndarray
    ) -> tuple:
        tokens = tree.tokens(text.split(b"\n")[line_no])
        for position in field_positions:
            tokens[position] = WILDCARD
        return (b" ".join(tokens).decode(errors="replace"),)

    def find_templates() -> DataFrame:
        fields = _find_recurring_lines(docs, tree).withColumn(
            "field", explode_outer("fields")
        )
        grouped = fields.groupBy("template", "first", "n_documents")
        return grouped.agg(*named_columns(fields="collect_set(field)")).select(
            "*", "first.*"
        )

    joined, struct_col = _join_as_struct(
        docs, materialize_with_cleanup(docs.sparkSession, find_templates), "inner"
    )
    input_cols = utf8_bytes("text"), f"{struct_col}.line_no", f"{struct_col}.fields"
    rendered = with_computed_columns(
        joined, "template string", render_template, *input_cols
    )
    return rendered.groupBy("template").agg(
        *named_columns(n_documents=f"max({struct_col}.n_documents)")
    )
