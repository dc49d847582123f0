"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Pages on the same host
share templates, so each page votes for the tag-and-class path of its top-scoring container, Spark aggregates the votes
per host, and each page's text is extracted from its candidate path with the most votes.

Each page is parsed once. Pages with the same host and candidate paths form a layout and resolve to the same path, so
only layouts are joined with the vote counts, regardless of how many templates a host has.
"""

from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchlake.llm.batches import make_text_udf
from matchlake.llm.html_outline import Container, BoilerplateLevel, Outline
from matchlake.llm.urls import extract_host
from matchlake.operators.partitioning import join_group_summaries
from matchlake.scratch import stage

MIN_VOTES = 2

# Fraction of a container's score propagated to its parent. The decay favors the innermost container of the text.
INHERITANCE_FACTOR = 0.7
SEMANTIC_BONUS = 2.0
HEADLINE_BONUS = 1.5
# Minimum number of non-link characters to distinguish content from a site name and tagline.
PROSE_CHARS = 120

CANDIDATE_TYPE = pa.struct(
    {"path": pa.int64(), "first": pa.int32(), "size": pa.int32()}
)
PARSED_PAGE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "readings": pa.list_(CANDIDATE_TYPE),
        "vote": pa.int64(),
        "name": "utf8",
    }
)


def _is_content(
    container: Container, marks: set[str], prose: int, page_prose: int, fallback: bool
) -> bool:
    """Return whether a container's contents outweigh the boilerplate signals from its tag and attributes."""
    if container.doubt is BoilerplateLevel.NONE or "main" in marks:
        return True
    if container.doubt is BoilerplateLevel.CERTAIN:
        return False
    wraps_page = 2 * prose > page_prose
    if container.doubt is BoilerplateLevel.HINTED:
        return wraps_page or (
            prose > 0
            and ("h1" in marks or "article" in marks or {"section", "p"} <= marks)
        )
    if container.doubt is BoilerplateLevel.LAYOUT and (
        "h1" in marks or (wraps_page and "article" in marks)
    ):
        return True
    return ("h1" in marks and prose >= PROSE_CHARS) or (fallback and "article" in marks)


class ParsedPage:
    """A page's text `blocks` and their containers, excluding text in menus, ads and other boilerplate."""

    def __init__(self, html: str | None):
        outline = Outline(html or "")
        self._containers = outline.containers
        for fallback in (False, True):
            eligible = self._eligible(outline, fallback)
            self.blocks = [
                block for block in outline.blocks if eligible[block.container]
            ]
            self._scores = self._positive_scores(eligible)
            if self._scores:
                break
        self._best = max(self._scores, key=self._scores.get, default=None)

    def _eligible(self, outline: Outline, fallback: bool) -> list[bool]:
        prose = [0] * len(self._containers)
        marks = [set(container.marks) for container in self._containers]
        for block in outline.blocks:
            prose[block.container] += block.prose
        eligible = [True]
        for container in self._containers[1:]:
            eligible.append(
                eligible[container.parent]
                and container.doubt <= BoilerplateLevel.HINTED
            )
        page_prose = sum(max(chars, 0) for chars in compress(prose, eligible))
        for index in reversed(range(1, len(prose))):
            container = self._containers[index]
            eligible[index] = _is_content(
                container, marks[index], prose[index], page_prose, fallback
            )
            if eligible[index]:
                prose[container.parent] += max(prose[index], 0)
                marks[container.parent] |= marks[index]
        for index, container in enumerate(self._containers[1:], 1):
            eligible[index] &= eligible[container.parent]
        self._has_headline = ["h1" in container_marks for container_marks in marks]
        return eligible

    def _positive_scores(self, eligible: list[bool]) -> dict[int, float]:
        sums, scores = [0.0] * len(eligible), {}
        for block in self.blocks:
            sums[block.container] += block.prose
        for index in reversed(range(len(sums))):
            container = self._containers[index]
            if sums[index] > 0:
                bonus = (
                    SEMANTIC_BONUS ** ("article" in container.marks)
                    * HEADLINE_BONUS ** self._has_headline[index]
                )
                scores[index] = sums[index] * bonus
            sums[container.parent] += INHERITANCE_FACTOR * sums[index]
        return scores

    def vote(self) -> tuple[int | None, str | None]:
        """Return the path hash and path name of the top-scoring container, or (None, None) if there is no prose."""
        if self._best is None:
            return None, None
        segments, index = [], self._best
        while index:
            segments.append(self._containers[index].step)
            index = self._containers[index].parent
        return self._containers[self._best].path, ">".join(reversed(segments))

    def readings(self) -> list[tuple[int, int, int]]:
        """Return (path hash, first block index, block count) for each container with prose, in document order."""
        first_block = [len(self.blocks)] * len(self._containers)
        counts = [0] * len(self._containers)
        for block_index, block in enumerate(self.blocks):
            first_block[block.container] = min(
                first_block[block.container], block_index
            )
            counts[block.container] += 1
        for index in reversed(range(1, len(first_block))):
            parent = self._containers[index].parent
            first_block[parent] = min(first_block[parent], first_block[index])
        prefix_sums = [0, *accumulate(counts)]
        best_by_path = {
            self._containers[index].path: index
            for index in sorted(self._scores, key=self._scores.get)
        }
        # Generic containers without a class may be unrelated despite sharing a path, so keep only the top-scoring one.
        return [
            (
                container.path,
                first_block[index],
                prefix_sums[container.end] - prefix_sums[index],
            )
            for index, container in enumerate(self._containers)
            if index in self._scores
            and (
                container.step not in ("div", "table", "td")
                or best_by_path[container.path] == index
            )
        ]

    def text_at(self, path: int | None) -> str:
        """Return the concatenated text blocks of the containers at `path`."""
        parts = (
            self.blocks[start : start + size]
            for candidate, start, size in self.readings()
            if candidate == path
        )
        return "\n\n".join(block.text for part in parts for block in part)


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = map(ParsedPage, pages.to_pylist())
    return pa.array(
        [
            ([block.text for block in page.blocks], page.readings(), *page.vote())
            for page in parsed
        ],
        PARSED_PAGE_TYPE,
    )


def _find_consensus_paths(parsed_df: DataFrame, min_votes: int) -> DataFrame:
    """Return the page count (`pages`) and consensus path (`winner`, `winner_name`) of each `layout` that has one.

    The document root and body are excluded because every page has them, regardless of template.
    """
    layout_votes_df = stage(
        parsed_df.groupBy("layout", "host", "paths", "vote", "name")
        .count()
        .where("host IS NOT NULL")
    )
    host_votes_df = layout_votes_df.groupBy("host", "vote", "name").agg(
        F.sum("count").alias("votes")
    )
    consensus_df = stage(
        host_votes_df.where(
            (F.col("votes") >= min_votes) & ~F.col("name").isin("", "body")
        )
    )
    layouts_df = stage(
        layout_votes_df.groupBy("layout", "host", "paths").agg(
            F.sum("count").alias("pages")
        )
    )
    candidates_df = (
        layouts_df.withColumn("vote", F.explode("paths"))
        .drop("paths")
        .join(consensus_df.hint("merge"), ["host", "vote"])
    )
    best_df = candidates_df.groupBy("layout", "pages").agg(
        F.expr("min(struct(-votes AS lead, name, vote)) AS best")
    )
    return stage(
        best_df.selectExpr(
            "layout", "pages", "best.vote AS winner", "best.name AS winner_name"
        )
    )


def extract_main_text(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Extract the main `text`, its `path` and a `by_consensus` flag from rows of `page_id`, `url` and `html`.

    Among the paths where a page has prose, the one with the most votes on its host is used, with ties broken by name.
    A page with no host, or no path with at least `min_votes`, falls back to its own top-scoring path. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Malformed HTML is parsed on a best-effort basis, and long or deeply nested pages are not truncated. Null pages and
    pages without prose yield empty text. Every input row votes and produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    page_col = make_text_udf(
        _parse_pages, from_arrow_type(PARSED_PAGE_TYPE).simpleString()
    )("html").alias("page")
    parsed_df = stage(
        pages.select("page_id", "url", page_col).select("page_id", "url", "page.*")
    )
    parsed_df = parsed_df.withColumns(
        {
            "host": extract_host("url"),
            "paths": F.sort_array(F.array_distinct("readings.path")),
        }
    )
    parsed_df = parsed_df.withColumn("layout", F.xxhash64("host", "paths"))
    selected_expr = "filter(readings, own -> own.path = coalesce(winner, vote))"
    return join_group_summaries(
        parsed_df, _find_consensus_paths(parsed_df, min_votes), "layout", "pages"
    ).selectExpr(
        "page_id",
        "url",
        rf"array_join(flatten(transform({selected_expr}, own -> slice(blocks, own.first + 1, own.size))), '\n\n') AS text",
        "coalesce(winner_name, name) AS path",
        "winner IS NOT NULL AS by_consensus",
    )
