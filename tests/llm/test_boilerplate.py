import random

from tastemill.llm import jobs
from tastemill.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import collect_row_counts, with_conflicting_columns, write_corpus
from tests.support import create_df


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "url string, text string", rows))


def test_keeps_line_exactly_at_max_ratio(spark):
    texts = ["at\nabove"] * 3 + ["above"] + ["\n"] * 6
    cleaned_df = remove_boilerplate(
        create_pages_df(spark, [("//a.example", text) for text in texts]), max_ratio=0.3
    )
    assert collect_row_counts(cleaned_df, "text") == {("at",): 3, ("",): 1, ("\n",): 6}


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    same_host_rows = [
        ("HTTP://me@A.example:80/x", " menu\t\nown"),
        ("http://a.example?q", "menu"),
        ("http://a.example", None),
    ]
    no_host_rows = [(None, "menu"), ("no url", "menu"), ("", "menu"), ("http://", "")]
    input_df = create_pages_df(
        spark,
        [
            *same_host_rows,
            same_host_rows[1],
            *no_host_rows,
            *[("http://[::1]:8/", long_text)] * 3,
        ],
    )
    cleaned_df = remove_boilerplate(input_df)
    assert cleaned_df.columns == [*input_df.columns, "host", "n_lines", "n_dropped"]
    assert collect_row_counts(cleaned_df, "host", "text", "n_lines", "n_dropped") == {
        ("a.example", "own", 2, 1): 1,
        ("a.example", "", 1, 1): 2,
        ("a.example", None, 0, 0): 1,
        (None, "menu", 1, 0): 3,
        (None, "", 1, 0): 1,
        ("[::1]", "", 60_000, 60_000): 3,
    }
    assert remove_boilerplate(input_df.limit(0)).isEmpty()


def test_clean_pages_job_removes_boilerplate_from_visible_text(spark, tmp_path):
    html = """<!DOCTYPE html><style>p {{}}</style><SCRIPT>let t = "</p>"</script><nav><a href="/">Home</a></nav>
        <!-- <p>hidden --><p>Page <b>{}</b>: 1 < 2 &amp;lt; 3<br/><footer>&copy; us</footer><script>cut off"""
    rows = [
        (page_id, "https://a.example/", html.format(page_id)) for page_id in range(3)
    ]
    cleaned_df = jobs.clean_pages(spark, write_corpus(tmp_path, pages=rows))
    expected = [
        (page_id, "a.example", 3, 2, f"Page {page_id}: 1 < 2 &lt; 3")
        for page_id in range(3)
    ]
    assert sorted(map(tuple, cleaned_df.collect())) == expected
