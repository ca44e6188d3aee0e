import random
from collections import Counter, defaultdict

from barkeep.llm.line_dedup import remove_common_lines
from tests.llm.corpus import (
    Document,
    documents,
    make_edge_case_documents,
    uses_python_udf,
    generate_sentences,
)
from tests.support import collect_sorted_tuples, collect_tuples

NOTICE = "All rights reserved."


def reference_line_dedup(rows: list[Document]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    max_doc_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    cleaned_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned_rows


def test_keeps_common_line_only_in_document_with_highest_id(spark):
    short_line = NOTICE[1:]
    rare_line = "only two documents have this line"
    accented_line = "É" * 20
    rows = [
        (1, f"{NOTICE}\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}"),
        (2, f"\t{NOTICE.upper()} \r"),
        (3, f"{short_line}\n{rare_line}\n{accented_line.lower()}"),
        (4, f"{NOTICE}\n{short_line}\n{NOTICE}\n{accented_line}\n"),
    ]
    cleaned_df = remove_common_lines(documents(spark, rows))
    expected_first_row = (
        1,
        f"{short_line}\n{rare_line}\n{rare_line}\n{accented_line}",
        5,
        1,
    )
    assert collect_sorted_tuples(cleaned_df) == [
        expected_first_row,
        (2, "", 1, 1),
        (*rows[2], 3, 0),
        (*rows[3], 5, 0),
    ]
    assert not uses_python_udf(cleaned_df)


def test_line_dedup_matches_reference_implementation(either_spark):
    rng = random.Random(0)
    line_pool = [*generate_sentences(rng, 400), "", *[NOTICE] * 100]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for doc_id in range(300)
    ]
    long_text = "\n".join(
        NOTICE if line_number % 2 else f"line {line_number}"
        for line_number in range(60_000)
    )
    rows += [
        *make_edge_case_documents(),
        *rows[:3],
        (7, f"another text\n{NOTICE}"),
        (None, f"{NOTICE}\nrest"),
        (-1, long_text),
    ]
    assert Counter(
        collect_tuples(remove_common_lines(documents(either_spark, rows)))
    ) == Counter(reference_line_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_common_lines(documents(spark, [])).isEmpty()
