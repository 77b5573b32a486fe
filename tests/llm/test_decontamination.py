import random
import re

from caseloom.llm import queries
from caseloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    generate_words,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, collect_dicts, records


def benchmark(spark, items):
    return make_corpus(spark, items, clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


def min_edit_distance(item_words, doc_words):
    costs = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, start=1):
        prev_costs, costs = costs, [i]
        for j, doc_word in enumerate(doc_words, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (doc_word != item_word),
                )
            )
    return min(costs)


def test_no_false_positives_and_high_recall_at_max_edit_distance(spark):
    rng = random.Random(0)
    items = [
        generate_words(f"item {number}", rng.choice([8, 15, 20, 33, 50, 64, 150]))
        for number in range(60)
    ]
    rows, expected = [], {}
    for doc_id in range(700):
        item_id = doc_id % len(items)
        edited_item = list(items[item_id])
        max_edits = len(items[item_id]) // 5
        for edit in range(max_edits + 2 * (doc_id >= 600)):
            pos = rng.randrange(len(edited_item))
            edit_type = rng.randrange(3)
            edited_item[pos : pos + (edit_type != 1)] = [f"edit{edit}"] * (
                edit_type != 2
            )
        words = (
            generate_words(doc_id, rng.choice([0, 70]))
            + edited_item
            + generate_words(-doc_id, rng.choice([0, 9]))
        )
        rows.append((doc_id, " ".join(words)))
        if (distance := min_edit_distance(items[item_id], words)) <= max_edits:
            expected[doc_id] = ([item_id], distance)
    result = find_contamination(
        make_corpus(spark, rows),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    actual = {
        row["doc_id"]: (row["item_ids"], row["min_edits"])
        for row in collect_dicts(result)
        if row["contaminated"]
    }
    assert actual == {doc_id: expected[doc_id] for doc_id in actual}
    assert len(rows) > len(expected) >= len(actual) >= 0.95 * len(expected)


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    question = generate_prose("question", 30)
    long_doc_suffix = " ".join(generate_prose("long", 40_000).split()[-25:])
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, None),
        (4, "?!"),
        (None, generate_prose("nameless", 50)),
    ]
    items += [
        (5, long_doc_suffix),
        (6, generate_prose("twice", 80)),
        (7, "天地玄黄宇宙洪荒日月盈昃"),
    ]
    rows = [
        *make_edge_case_rows(),
        (10, "Q:" + question.upper().replace(" ", "!!\n")),
        (11, "文天地玄黄、宇宙洪水日月盈昃字"),
    ]
    rows += [(12, question[:90]), (13, question[90:])]
    matches_by_text = {
        rows[4][1]: ([5], 0),
        rows[5][1]: ([6], 0),
        rows[10][1]: ([], 0),
        rows[-4][1]: ([1, 2], 0),
    }
    matches_by_text[rows[-3][1]] = ([7], 1)
    docs = make_corpus(spark, rows, partitions=1, clashing=True)
    items = benchmark(spark, items)
    expected = [
        (doc_id, text in matches_by_text, *matches_by_text.get(text, ([], None)))
        for doc_id, text in rows
    ]
    assert_rows(find_contamination(docs, items, block_bytes=600), expected)
    assert_rows(
        drop_contaminated(docs, items),
        [(*row, *CONFLICTING_COLUMNS) for row in rows if row[1] not in matches_by_text],
    )


def test_empty_tables_and_very_short_items(spark):
    assert_rows(
        find_contamination(make_corpus(spark, []), benchmark(spark, [(1, "a b")])), []
    )
    assert_rows(
        find_contamination(make_corpus(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, False, [], None)],
    )
    result = find_contamination(
        make_corpus(spark, [(1, "c a b"), (2, None)]),
        benchmark(spark, [(1, "b"), (2, "b a")]),
    )
    assert_rows(result, [(1, True, [1], 0), (2, False, [], None)])


def test_query_flags_exactly_the_contaminated_documents(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        item["item_id"]: normalize(item["text"])
        for item in records(sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in records(sample_dir, "documents")
    }
    expected = [
        (doc_id, [item_id for item_id, item in items.items() if item in text])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        queries.decontamination(spark, sample_dir).select("doc_id", "item_ids"),
        expected,
    )
