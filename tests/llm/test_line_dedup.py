"""Test site boilerplate removal against a reference implementation. All pages are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit

from fleetmart.llm import jobs
from fleetmart.llm.line_dedup import remove_site_boilerplate
from fleetmart.llm.web import url_host, visible_text
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SPACES = " \t\r\v\f"


def run_boilerplate_removal(spark, rows: list, **kwargs):
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "host string, text string")
    )
    return remove_site_boilerplate(pages_df, col("host"), **kwargs)


def reference_boilerplate_removal(
    rows: list, max_ratio: float, min_pages: int
) -> list[tuple]:
    pages = {(host, text) for host, text in rows if None not in (host, text)}
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in pages
        for line in {x.strip(SPACES) for x in text.split("\n")}
    )

    def should_keep_line(host: str, line: str) -> bool:
        page_count = pages_per_line[host, line]
        return (
            not line
            or page_count < min_pages
            or page_count / pages_per_host[host] <= max_ratio
        )

    def clean_text(host: str, text: str) -> str:
        return "\n".join(
            line
            for line in text.split("\n")
            if should_keep_line(host, line.strip(SPACES))
        )

    return [(host, text and clean_text(host, text)) for host, text in rows]


def test_removes_only_lines_above_per_site_ratio(spark):
    rows = [
        ("a", "menu\none\n\nhalf\nmenu"),
        ("a", " menu\r\ntwo\n\nhalf"),
        ("a", "menu"),
        ("a", "four\n"),
        ("a", None),
        ("b", "menu\nelsewhere"),
        *[("copied", "whole\npage")] * 3,
        *[(None, f"menu\n{n}") for n in range(3)],
    ]
    actual = run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2).collect()
    assert_conflicting_columns_preserved(actual)
    changed = [("one\n\nhalf", 5, 2), ("two\n\nhalf", 4, 1), ("", 1, 1), (None, 0, 0)]
    unchanged = [(text, 2, 0) for _, text in rows[3:] if text]
    assert_same_rows(
        [(r.text, r.n_lines, r.n_removed) for r in actual], changed + unchanged
    )


def test_handles_host_skew_and_long_pages(spark, as_if_huge):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", f"site{rng.randrange(9)}"]),
            "\n".join(
                f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(12))
            ),
        )
        for _ in range(400)
    ]
    rows += [("long", "\n".join(map(str, range(n, 50_000 + n)))) for n in range(3)]
    assert_same_rows(
        run_boilerplate_removal(spark, rows).select("host", "text"),
        reference_boilerplate_removal(rows, 0.05, 3),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []).isEmpty()


def test_visible_text_has_one_line_per_block(spark):
    html = '<title>T</title><script>a="</p>"</script><!-- <p>x -->'
    html += "<P>1 < 2 <b>&amp;lt;</b><br> z <style>"
    assert (
        spark.range(1).select(visible_text(lit(html))).first()[0] == "T\n1 < 2 &lt;\nz"
    )


def test_job_matches_reference_on_sample_pages(spark, sample_dir):
    pages_df = jobs.read_corpus_table(spark, sample_dir, "pages")
    rows = pages_df.select(
        url_host(pages_df["url"]), visible_text(pages_df["html"])
    ).collect()
    actual_df = jobs.pages_without_boilerplate(spark, sample_dir)
    assert_same_rows(
        actual_df.select("host", "text"), reference_boilerplate_removal(rows, 0.05, 3)
    )
    assert not actual_df.filter("n_removed > 0").isEmpty()
