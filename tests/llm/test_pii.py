"""Surrogates for personal data.  All personal data here is made up for the tests."""

import re

import pytest

from sensorlake.llm.pii import FIRST_NAMES, pseudonymize, surrogate, with_lengths

KEY = b"a key for tests"


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def shape(value):
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", value)))


@pytest.mark.parametrize("kind, values", [
    ("ip", [f"10.{i % 250}.{i // 250}.7" for i in range(600)]),
    ("phone", [f"+44 20 7946 {i:04d}" for i in range(600)] + [f"+1 212 555 {i:04d}" for i in range(600)]),
    ("card", [f"4111 1111 1111 {i:04d}" for i in range(600)]),
    ("email", [f"user{i:03d}@mail.test" for i in range(600)]),
    ("name", [f"{first} Roe" for names in FIRST_NAMES.values() for first in names]),
])
def test_surrogates_are_distinct_and_keep_the_format(kind, values):
    found = [surrogate(KEY, kind, v) for v in values]
    assert len(set(found)) == len(set(values))
    assert not any(a == b for a, b in zip(values, found))
    assert found == [surrogate(KEY, kind, v) for v in values]
    assert surrogate(b"another key", kind, values[0]) != found[0] or kind == "name"
    if kind in ("phone", "card"):
        assert [shape(v) for v in found] == [shape(v) for v in values]
    if kind == "card":
        assert [luhn(v) for v in found] == [luhn(v) for v in values]
    if kind == "ip":
        assert all(0 <= int(part) < 256 for v in found for part in v.split("."))
    if kind == "name":
        group = {name: g for g, names in FIRST_NAMES.items() for name in names}
        assert all(group[a.split()[0]] == group[b.split()[0]] for a, b in zip(values, found))


@pytest.mark.parametrize("number", [
    "+33 1 23 45 67 89", "+1.663.555.6869", "+1 (663) 555-6869", "(663) 555-6869", "663-555-6869", "01 23 45 67 89", "(020) 7946 0958", "+49 (0)30 1234567",
])
def test_phone_formats(spark, number):
    text = pseudonymize(spark.createDataFrame([(f"Call {number}, now.",)], "text string"), KEY).first()[0]
    assert shape(text) == shape(f"Call {number}, now.") and number not in text


def test_whole_names_and_their_later_mentions(spark):
    text = "Mr O'Brien, Mr Jean-Luc Picard and Dr. John Paul Smith met. Smith left, then John Smith and Picard. On 01.02.2026 10:00 all was done."
    found = pseudonymize(spark.createDataFrame([(text,)], "text string"), KEY).first()[0]
    assert not re.search("Brien|Jean|Luc|Picard|John|Paul|Smith", found)
    assert found.endswith(" On 01.02.2026 10:00 all was done.")
    smith = re.search(r"Dr\. .* (\S+) met", found)[1]
    assert found.count(smith) == 3


@pytest.mark.parametrize("title, name, group", [
    ("Mrs", "Wilhelmina Roe", "latin female"), ("Herr", "Zacharias Roe", "latin male"), ("г-жа", "Зинаида Роева", "cyrillic female"),
])
def test_given_names_follow_the_title(spark, title, name, group):
    found = pseudonymize(spark.createDataFrame([(f"{title} {name} came",)], "text string"), KEY).first()[0].split()
    assert found[1] in FIRST_NAMES[group] and found[2] != name.split()[1]


def test_different_people_stay_different():
    given = "Abigail Beatrice Wilhelmina Charlotte Dorothy Edith Florence Gertrude Harriet Ingrid Maria Anna".split()
    names = [f"{g} {last}" for g in given for last in ("Roe", "Doe", "Poe")]
    found = {surrogate(KEY, "name", n, "female") for n in names}
    assert len(found) == len(names)
    assert all(n.split()[0] in FIRST_NAMES["latin female"] for n in found)


@pytest.mark.parametrize("text", ["John Smith wrote it.", "It was by Prof. Jane Smith.", "(Maria van der Smith)"])
def test_names_without_a_common_title(spark, text):
    found = pseudonymize(spark.createDataFrame([(text,)], "text string"), KEY).first()[0]
    assert not re.search("John|Jane|Maria|Smith", found) and found[-1] == text[-1]


def test_long_runs_without_spaces(spark):
    run = "iVBORw0KGgo" * 100_000
    docs = spark.createDataFrame([(f"{run} jane.roe@mail.test {run}@",)], "text string")
    found = with_lengths(pseudonymize(docs, KEY)).first()
    assert found["text"].startswith(run) and "jane.roe" not in found["text"] and found["n_chars"] == len(found["text"])


def test_no_name_stays_as_it_is():
    names = ["王小明", "王", "محمد علي", "김민수", "Ö", "Ng", "Éa", *(a + b for a in "ABCDEFGHIJ" for b in "aeioubcdfg")]
    found = [surrogate(KEY, "name", n) for n in names]
    assert not any(a == b for a, b in zip(names, found)) and len(set(found)) == len(names)


def test_texts(spark):
    data = ["jane.roe@mail.test", "+44 20 7946 0958", "192.0.2.17", "4111 1111 1111 1111"]
    clean = "Version 1.2.3 of 2026-01-02 costs 12.50; see page 4."
    rows = [(1, f"Write to {data[0]}, call {data[1]}."), (2, f"{data[0]} from {data[2]} paid with {data[3]}"), (3, clean), (4, None), (5, ""), (5, ""), (6, f"{clean} " * 20_000)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, replaced string")
    found = pseudonymize(docs, KEY)
    assert found.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert not any(value in text for value in data for text in (texts[1], texts[2]))
    assert texts[1].split()[2].rstrip(",") == texts[2].split()[0]
    assert {i: texts[i] for i in (3, 4, 5, 6)} == {i: t for i, t in rows if i > 2}
    assert pseudonymize(docs.limit(0), KEY).count() == 0
