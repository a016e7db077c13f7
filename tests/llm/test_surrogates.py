import re

from cairn.llm import surrogates as s

# All names, numbers, addresses and secrets below are made up for the tests.
TEXTS = [
    "Write to ann.lee7@mail.example.org or ANN.LEE7@MAIL.EXAMPLE.ORG, call +1 (743) 555-3824.",
    'Host 227.5.221.1 with token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and card 4111 1111 1111 1111.',
    "Mrs. Anna Smith met Mr. John Smith; Frau Müller and Госпожа Иванова left. Mrs. Anna Smith stayed.",
    "Apache License, Version 2.0. Founded 1999, 12.50 dollars, 10,000 rows, 3-4 days.",
]
SCHEMA = "doc_id bigint, text string, kind string"


def test_surrogates_keep_kind_and_coreference(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (9, None, "x"), (10, "", "x"), (0, TEXTS[0], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = s.replace_entities(spark, table, "key", count_column="n")
    assert got.columns == ["doc_id", "text", "kind", "n"]
    found = {(r.doc_id, r.kind): r for r in got.collect()}
    assert got.count() == len(rows)
    first, second, third, fourth = (found[i, "x"].text for i in range(4))
    assert found[None, None].text == first and found[9, "x"].text is None and found[10, "x"].text == ""
    assert fourth == TEXTS[3] and found[3, "x"].n == 0 and found[0, "x"].n == 3 and found[1, "x"].n == 3
    mails = re.findall(r"\S+@\S+\.(?:org|ORG)", first)
    assert mails[0].upper() == mails[1] and len(mails[0]) == len("ann.lee7@mail.example.org") and "ann" not in first
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", first) and "555-3824" not in first
    assert re.fullmatch(r'Host (\d+\.){3}\d+ with token = "[0-9a-f]{40}" and card (\d{4} ){3}\d{4}\.', second)
    assert s._luhn(re.sub(r"\D", "", second[-20:])) == 0 and "4111 1111" not in second
    names = re.findall(r"Mrs\. (\w+ \w+)", third)
    assert names[0] == names[1] != "Anna Smith" and names[0].split()[0] in s._GIVEN["female", "latin"]
    assert re.search("Госпожа [А-Я][а-я]+ left", third) and "Иванова" not in third


def test_collisions_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(s, "surrogate", lambda key, kind, normal, attempt=0: str(hash((int(normal), attempt)) % 60 + 30).zfill(3))
    found = spark.createDataFrame([("card", f"{i:03}") for i in range(40)], "kind string, normal string")
    got = s._resolved(spark, found, b"k").collect()
    assert len({r.drawn for r in got}) == 40 and not {r.drawn for r in got} & {f"{i:03}" for i in range(40)}


def test_more_names_than_short_surrogates(spark):
    names = [a + b + c + d for a in "BDFGKLMN" for b in "aeiou" for c in "bdfgklmnprst" for d in ("ack", "eck", "ick", "ock", "uck", "ard", "erd", "ird", "ord")]
    table = spark.createDataFrame([(i, f"Mr. {n} and Mrs. {n}a Hill came.", "x") for i, n in enumerate(names)], SCHEMA)
    got = [re.findall(r"Mrs?\. ([\w -]+?) (?:and|came)", r.text) for r in s.replace_entities(spark, table, "key").collect()]
    assert len(names) > 3375 and len({g[0] for g in got}) == len({g[1] for g in got}) == len(names)
    assert len({g[1].split()[-1] for g in got}) == 1


def test_parts_of_a_name_and_mentions_without_address(spark):
    text = ("Anna Smith wrote. Mrs. Anna Smith and Mr. John Smith met Mr. Hill. Mrs. Smith left; Anna Smith's car, "
            "Smith, ANNA, John and Hill stayed. Smithson and hill too.")
    other = "Mr. Smith spoke."
    got = {r.doc_id: r.text for r in s.replace_entities(
        spark, spark.createDataFrame([(1, text, "x"), (2, other, "x")], SCHEMA), "key").collect()}
    anna, smith, john, hill = re.search(r"Mrs\. (\S+) (\S+) and Mr\. (\S+) \2 met Mr\. (\w+)\.", got[1]).groups()
    assert not {anna, smith, john, hill} & {"Anna", "Smith", "John", "Hill"}
    assert got[1] == (f"{anna} {smith} wrote. Mrs. {anna} {smith} and Mr. {john} {smith} met Mr. {hill}. Mrs. {smith} left; "
                      f"{anna} {smith}'s car, {smith}, {anna.upper()}, {john} and {hill} stayed. Smithson and hill too.")
    assert got[2] == f"Mr. {smith} spoke."


def test_empty_table(spark):
    assert s.replace_entities(spark, spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_other_scripts_keep_theirs(spark):
    rows = ["call ٠١٢ ٣٤٥ ٦٧٨٩ now", "card ４１１１ １１１１ １１１１ １１１１.", "Mr. Παπαδόπουλος and Mrs. 王小明 came", "Mr. O'Brien left; O'Brien's hat",
            "api_key=Zq81-ABCdefgh. host 2001:db8::1 up", "token: 24be64439e3e49cf"]
    got = {r.doc_id: r.text for r in s.replace_entities(spark, spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], SCHEMA), "key").collect()}
    assert re.fullmatch("call [٠-٩]{3} [٠-٩]{3} [٠-٩]{4} now", got[0]) and got[0] != rows[0]
    card = re.fullmatch("card ((?:[０-９]{4} ){3}[０-９]{4})\\.", got[1])[1]
    assert s._luhn(card.replace(" ", "")) == 0 and card not in rows[1]
    greek, han = re.fullmatch(r"Mr\. (\w+) and Mrs\. (\w+) came", got[2]).groups()
    assert re.fullmatch("[Ͱ-Ͽ]+", greek) and re.fullmatch("[一-鿿]+", han) and greek != "Παπαδόπουλος" and han != "王小明"
    assert "Brien" not in got[3]
    assert re.fullmatch(r"api_key=[A-Z][a-z]\d\d-[A-Z]{3}[a-z]{5}\. host [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f] up", got[4]) and "Zq81" not in got[4]
    assert re.fullmatch("token: [0-9a-f]{16}", got[5]) and got[5] != rows[5]


def test_full_formats_stay_distinct():
    """Every number of a format occurs: all surrogates differ, and none is its own original."""
    for kind, values in {"phone": [f"{i:03}" for i in range(1000)], "card": [f"{i:04}" for i in range(10_000)],
                         "secret": [a + b + "-7" for a in "abcdefghijklmnopqrstuvwxyz" for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]}.items():
        drawn = [s.fixed_surrogate(b"key", kind, v) for v in values]
        assert len(set(drawn)) == len(values) and all(a != b and len(a) == len(b) for a, b in zip(values, drawn))
        if kind == "card":
            assert all(s._luhn(a) == s._luhn(b) for a, b in zip(values, drawn))


def test_long_text(spark):
    text = "plain words " * 40_000 + "Mrs. Anna Smith wrote to a.b@c.example.org"
    (row,) = s.replace_entities(spark, spark.createDataFrame([(None, text, "x")], SCHEMA), "key").collect()
    assert row.text.startswith(text[:480_000]) and "Smith" not in row.text and "a.b@c" not in row.text
