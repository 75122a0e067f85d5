"""One entity, one surrogate, whatever its format.  All personal data here is made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from docfold.llm.surrogates import assign_surrogates, replace_entities


def replaced(spark, *texts: str | None) -> list[str | None]:
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r.text for r in replace_entities(rows, "k").orderBy("n").collect()]


def test_one_person_with_and_without_title_or_first_name(spark):
    first, second, third = replaced(
        spark, "Frau Anna Berg kam. Frau Berg, ANNA BERG und Anna Berg's Hund; Bergwerk, Berlin.", "Mr Berg met Mr. Berg and Dr. Karl Berg.",
        "Госпожа Анна Петрова и Петрова. Anna Berg is nobody here.")
    name, surname = re.match(r"Frau (\w+) (\w+) kam", first).groups()
    assert first == (f"Frau {name} {surname} kam. Frau {surname}, {name.upper()} {surname.upper()} und {name} {surname}'s Hund; "
                     "Bergwerk, Berlin.")
    assert name.endswith("a") and {name, surname}.isdisjoint({"Anna", "Berg"})
    assert re.fullmatch(rf"Mr {surname} met Mr\. {surname} and Dr\. \w+ {surname}\.", second) and "Karl" not in second
    new, family = re.match(r"Госпожа ([а-яА-Я]+) ([а-яА-Я]+) и \2\. Anna Berg is nobody here\.$", third).groups()
    assert new.endswith("а") and family != "Петрова"


def test_one_number_in_several_formats(spark):
    text, = replaced(spark, "+1 (555) 555-0100, 555-555-0100; 4000 1234 1234 1234 = 4000123412341234 = 4000-1234-1234-1234; 123-45-6789")
    digits = [re.sub(r"\D", "", part) for part in re.split("[,;=]", text)]
    assert digits[0] == "1" + digits[1] and digits[2] == digits[3] == digits[4] and "5555550100" != digits[1]
    assert re.sub(r"\d", "0", text) == "+0 (000) 000-0000, 000-000-0000; 0000 0000 0000 0000 = 0000000000000000 = 0000-0000-0000-0000; 000-00-0000"


def test_addresses_keep_script_case_and_identity(spark):
    text, = replaced(spark, "иван.петров@почта.example.рф Ann.Lee@Mail.example.com ann.lee@mail.example.com bob@mail.example.com")
    a, b, c, d = text.split()
    assert re.fullmatch(r"[а-я]{4}\.[а-я]{6}@[а-я]{5}\.[a-z]{7}\.рф", a) and "петров" not in a
    assert re.match(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}@[A-Z]", b) and b.lower() == c and c.split("@")[1] == d.split("@")[1]


def test_distinct_identities_stay_distinct(spark):
    """All one-letter mailboxes, and more names than short surrogates exist."""
    letters = [("mailbox", chr(97 + i), None) for i in range(26)] + [("mailbox", "-", None)]
    names = [("name", f"n{i}", "f") for i in range(700)]
    found = assign_surrogates(spark.createDataFrame(letters + names, "kind string, identity string, gender string"), "k").collect()
    assert len(found) == 727 == len({(r.kind, r.surrogate) for r in found})
    assert not {r.surrogate for r in found if r.identity != "-"} & {r.identity for r in found}


def test_odd_texts(spark):
    long = "plain words 4.0 " * 100000
    assert replaced(spark, None, "", "Clean text 4.0.", long + "a@b.example.com")[:3] == [None, "", "Clean text 4.0."]
    rows = spark.createDataFrame([("x", 1)], "text string, n_entities int")
    assert replace_entities(rows, "k").collect()[0].n_entities == 0 and replace_entities(rows.limit(0), "k").count() == 0
    repeated = rows.unionAll(rows).select(F.lit("call 555-555-0100").alias("text"))
    assert len({r.text for r in replace_entities(repeated, "k").collect()}) == 1 and replace_entities(repeated, "k").count() == 2
