"""Tests for per-site boilerplate line removal."""

import pytest

from blotter.llm.boilerplate import (
    remove_boilerplate,
    url_host,
    remove_boilerplate_without_counts,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_shuffles,
    with_conflicting_columns,
)


@pytest.fixture(params=["in place", "by join"])
def either_way(request):
    if request.param == "by join":
        request.getfixturevalue("as_if_large")


def site(name, *texts):
    return [{"source": name, "text": text} for text in texts]


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark, either_way):
    docs = documents(
        spark,
        *site(
            "a",
            "menu\none\nmenu",
            " menu\t\r\n\ntwo",
            "menu",
            "half\nthree",
            "half\nhalf\nhalf",
        ),
        *site("b", "menu\nfour", "tie", "tie", "five"),
        *site(None, "footer\nsix", "seven\nfooter", None),
    )
    assert collect_sorted(
        remove_boilerplate(docs, max_ratio=0.5, min_pages=2),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    ) == [
        (0, "one", 3, 2),
        (1, "\ntwo", 3, 1),
        (2, "", 1, 1),
        (3, "half\nthree", 2, 0),
        (4, "half\nhalf\nhalf", 3, 0),
        (5, "menu\nfour", 2, 0),
        (6, "tie", 1, 0),
        (7, "tie", 1, 0),
        (8, "five", 1, 0),
        (9, "six", 2, 1),
        (10, "seven", 2, 1),
        (11, None, 0, 0),
    ]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, either_way
):
    long_text = "\n".join(f"line {i}\nmenu" for i in range(50_000))
    duplicates = [{"doc_id": None, "text": "menu\nkept"}] * 2
    docs = with_conflicting_columns(
        documents(spark, *EDGE_CASE_TEXTS, long_text, *duplicates),
        "N_LINES",
        "host",
        "line",
        "page",
        "lines",
    )
    cleaned_df = remove_boilerplate(docs)

    assert cleaned_df.columns == [
        *(name for name in docs.columns if name != "N_LINES"),
        "n_lines",
        "n_removed",
    ]
    assert remove_boilerplate_without_counts(docs).dtypes == docs.dtypes
    expected = [
        (None, "kept"),
        (None, "kept"),
        *enumerate([*EDGE_CASE_TEXTS, long_text.replace("\nmenu", "")]),
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text") == expected


def test_removes_many_boilerplate_lines_without_shuffling_texts(spark):
    notice = "\n".join(f"clause {i}" for i in range(30_000))
    cleaned_df = remove_boilerplate(
        documents(spark, *(f"{notice}\npage {i}" for i in range(3)))
    )
    assert not [shuffle for shuffle in find_shuffles(cleaned_df) if "page" in shuffle]
    assert collect_sorted(cleaned_df, "text", "n_removed") == [
        (f"page {i}", 30_000) for i in range(3)
    ]


def test_groups_documents_by_url_host(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80/2?x",
        "https://a.example",
        "https://b.example/",
        "no url",
    ]
    docs = documents(spark, *({"source": url, "text": f"menu\n{url}"} for url in urls))
    cleaned_df = remove_boilerplate(docs, url_host("source"))
    assert collect_sorted(cleaned_df, "doc_id", "n_removed") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_empty_input_returns_no_rows(spark, either_way):
    assert remove_boilerplate(documents(spark)).isEmpty()
