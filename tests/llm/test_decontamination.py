import random
import re
from itertools import combinations

import duckdb
import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from topcut.llm.corpus import BENCHMARK
from topcut.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from topcut.llm.statements import BENCHMARK_CONTAMINATION

PASSAGE = words(13, "passage")


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, BENCHMARK.ddl))


def substitute_words(passage, positions):
    return ["other" if i in positions else word for i, word in enumerate(passage)]


def brute_force_overlaps(text, item):
    """Return the word positions in `text` that overlap `item`, comparing all pairs of windows."""
    text, item = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(13, len(item))
    return {
        start + offset
        for start in range(len(text) - width + 1)
        for item_start in range(len(item) - width + 1)
        if sum(map(str.__ne__, text[start : start + width], item[item_start:]))
        <= (2 if width == 13 else 1 if width >= 8 else 0)
        for offset in range(width)
    }


def test_flags_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        words(n % 7, n) + substitute_words(PASSAGE, positions)
        for n, positions in enumerate(substitutions)
    ]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_contamination(
        documents_df, make_benchmark_df(spark, [(1, " ".join(PASSAGE))])
    )
    assert_no_python_udfs(flagged_df)
    assert flagged_df.columns == [
        *documents_df.columns,
        "contaminated",
        "n_items",
        "longest_overlap",
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "n_items", "longest_overlap"),
        [
            (n, True, 1, 13) if len(positions) == 2 else (n, False, 0, 0)
            for n, positions in enumerate(substitutions)
        ],
    )


def test_short_benchmark_items_are_matched_and_logged(spark, caplog):
    # The benchmark items and their edited copies are synthetic.
    items = {size: [f"i{size}w{i}" for i in range(size)] for size in range(1, 14)}
    texts, expected = [], []
    for size, item in items.items():
        for positions in (
            combo for count in range(3) for combo in combinations(range(size), count)
        ):
            is_match = len(positions) <= (2 if size == 13 else 1 if size >= 8 else 0)
            for n_before, n_after in ((0, 0), (9, 0), (0, 9)):
                expected.append((len(texts), is_match, int(is_match), size * is_match))
                texts.append(
                    " ".join(
                        words(n_before, positions)
                        + substitute_words(item, positions)
                        + words(n_after, positions)
                    )
                )
    documents_df = make_documents_df(spark, enumerate(texts))
    rows = [(size, " ".join(item)) for size, item in items.items()]
    benchmark_df = make_benchmark_df(spark, [*rows, (20, None), (21, "?")])
    flagged_df = flag_contamination(documents_df, benchmark_df)
    assert_same_rows(flagged_df.select("doc_id", *flagged_df.columns[-3:]), expected)
    assert "2 benchmark items have no words" in caplog.text
    assert "7 benchmark items under 8 words" in caplog.text
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("doc_id", "text").toArrow()
        )
        connection.register(
            "benchmark", benchmark_df.select("item_id", "text").toArrow()
        )
        assert_same_rows(connection.sql(BENCHMARK_CONTAMINATION).fetchall(), expected)


@pytest.mark.parametrize("max_broadcast_seeds", [100, 10_000])
def test_overlaps_match_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_seeds
):
    rng = random.Random(1)
    items = [
        (n, " ".join(words(size, n, 3)))
        for n, size in enumerate([0, 7, 8, 12, 13, 30, 50])
    ]
    rows = []
    for doc_id in range(60):
        excerpts = [rng.choice(items)[1].split()[rng.randrange(2) :] for _ in range(2)]
        parts = [
            substitute_words(passage, rng.sample(range(50), 6)) for passage in excerpts
        ]
        rows.append(
            (
                doc_id,
                ", ".join(parts[0] + words(doc_id % 9, doc_id, 3) + parts[1]).upper(),
            )
        )
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        SeedFamily(),
        max_broadcast_seeds,
    )
    actual = [
        (row.doc_id, row.item_id, row.first_word + offset)
        for row in collect_rows(overlaps_df)
        for offset in range(row.n_words)
    ]
    expected = [
        (doc_id, item_id, position)
        for doc_id, text in rows
        for item_id, item in items
        for position in brute_force_overlaps(text, item)
    ]
    assert len(expected) > 500
    assert_same_rows(actual, expected)


def test_edge_case_rows_are_filtered_by_text_not_doc_id(spark):
    leaked_text = " ".join(PASSAGE)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    long_text = " ".join(words(200_000, "long"))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, "clean"),
        (4, long_text),
        (3, "clean"),
    ]
    contaminated_rows = [
        (3, leaked_text),
        (None, leaked_text),
        (5, leaked_text),
        (5, leaked_text),
        (6, f"{long_text} {leaked_text}"),
    ]
    documents_df = make_documents_df(
        spark, [*clean_rows, *contaminated_rows, (7, f"前{cjk_text}后")]
    )
    benchmark_df = make_benchmark_df(
        spark,
        [(None, leaked_text), (None, leaked_text), (2, None), (3, ""), (4, cjk_text)],
    )
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.dtypes == documents_df.dtypes
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, [(1, "a")])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 1
    assert flag_contamination(documents_df.limit(0), benchmark_df).count() == 0


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("11111111",))
