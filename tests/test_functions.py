"""Test row-level functions against known examples and Python's own parsers. All malformed text is synthetic."""

import ast
import csv
import io
import itertools
import random
import time
import warnings

import pytest

from griya.functions import csv_text, labels, numbers, specs
from griya.functions.markup import PageMarkers, parse_listing_html
from griya.functions.sql import digest, literal
from griya.operators.reshape import parse_specs
from griya.rules import Rules
from griya.sources.tables import create_constant_table
from tests.tables import EDGE_CASE_SPEC_LISTS

ATTRIBUTES = [("data-u", "/a/"), ("href", "/x/"), ("class", "harga")]


def evaluate(spark, expression: str, texts) -> list:
    df = create_constant_table(
        spark, enumerate(texts), "n int, text string"
    ).repartition(1)
    return [value for _, value in sorted(df.selectExpr("n", expression).collect())]


def assert_evaluates_to(spark, expression: str, examples: dict) -> None:
    assert dict(zip(examples, evaluate(spark, expression, examples))) == examples


def test_parse_price_truncates_in_float_and_exact_modes(spark):
    expression = f"array({numbers.parse_price('text')}, {numbers.parse_price('text', Rules(exact_prices=True))})"
    examples = {
        "Rp 815 Juta": [815, 815],
        "Rp 1,75 Miliar": [1750, 1750],
        "Rp 2,01 Miliar": [2009, 2010],
        "Rp 1,5 Triliun": [1_500_000, 1_500_000],
        "Rp 99,9 Juta": [99, 99],
        "Rp 1.250 Juta": [1, 1],
        "Rp 852 Juta - 1 Miliar": [852_100, 852_100],
        f"Rp {'0' * 50}1,{'9' * 50} Miliar": [2000, 1999],
        f"Rp {2**63 - 1} Juta": [None, 2**63 - 1],
        f"Rp {2**63} Juta": [None, None],
        f"Rp {'9' * 400} Juta": [None, None],
        **dict.fromkeys(
            ["Rp 1.250,5 Juta", "Rp 5 miliar", "Rp - Miliar", "500", "", None],
            [None, None],
        ),
    }
    assert_evaluates_to(spark, expression, examples)


def test_numeric_parsers_return_null_for_invalid_numbers(spark):
    invalid_examples = dict.fromkeys(
        ["", "1e3", "NaN", "0x10", "3+1", "9" * 19, "\xa090", None]
    )
    assert_evaluates_to(
        spark,
        numbers.parse_area("text"),
        {"108 m²": 108, " -4m²\n": -4, "72,5 m²": None, **invalid_examples},
    )
    assert_evaluates_to(
        spark,
        numbers.parse_power("text"),
        {"10.600 Watt": 10.6, "2200 watt": None, "5.": None, **invalid_examples},
    )
    assert_evaluates_to(
        spark,
        numbers.fill_default("text", 1),
        {None: 1, "": None, "2.5": None, "\x0b+3\f": 3},
    )


def test_infer_floors_compares_areas_as_strings_unless_numeric_floors_is_set(spark):
    rule_variants = (Rules(), Rules(numeric_floors=True))
    floor_exprs = [
        numbers.infer_floors("string(NULL)", "text", "'100 m²'", rules)
        for rules in rule_variants
    ]
    examples = {
        "84 m²": [2, 1],
        "1000 m²": [2, 2],
        "100 m²": [1, 1],
        "0101 m²": [1, 2],
        "x": [2, 1],
        None: [1, 1],
    }
    assert_evaluates_to(spark, f"array({', '.join(floor_exprs)})", examples)


def test_label_normalization_ignores_case_but_not_whitespace(spark):
    expression = f"array({labels.normalize_furnishing('text')}, {labels.normalize_condition('text')})"
    examples = {
        "SEMI FURNISHED": ["Furnished", "Bagus"],
        "Butuh Renovasi": ["Unfurnished", "Butuh renovasi"],
        "unfurnished ": [None, "Bagus"],
        None: [None, "Bagus"],
    }
    assert_evaluates_to(spark, expression, examples)


def test_estate_keywords_match_as_literal_substrings(spark):
    assert_evaluates_to(
        spark,
        labels.housing_estate_flag("text"),
        {"Tempat GYM": 1, "One Gate System": 1, "Track Lari": 0, None: 0},
    )
    assert_evaluates_to(
        spark,
        labels.housing_estate_flag("text", Rules(estate_keywords=["a.c (24)"])),
        {"A.C (24)": 1, "abc 24": 0},
    )
    assert_evaluates_to(
        spark, labels.housing_estate_flag("text", Rules(estate_keywords=[])), {"gym": 0}
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "%_\n\t",
        "m² 🏠",
        -(2**63),
        0.1 + 0.2,
        1e-300,
        float("inf"),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_digest_does_not_collide_on_nulls_or_delimiters(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    assert create_constant_table(spark, rows, "x string, y string").selectExpr(
        digest("xy")
    ).distinct().count() == len(rows)


def parse_pairs_with_python(text: str | None) -> list | None:
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            parsed = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    if type(parsed) is not list or not all(
        isinstance(pair, (list, tuple)) for pair in parsed
    ):
        return None
    if not all(
        item is None or isinstance(item, str) for pair in parsed for item in pair
    ):
        return None
    return [(*pair, None, None)[:2] for pair in parsed]


def parse_pairs_with_spark(spark, texts: list) -> list:
    df = create_constant_table(
        spark, enumerate(texts), "n int, text string"
    ).repartition(1)
    pairs_by_index = {
        row.n: list(zip(row.spec_keys, row.spec_values))
        for row in parse_specs(df, "text").collect()
    }
    return [pairs_by_index.get(n) for n in range(len(texts))]


def random_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            [*"ab ,'\"\\[]()\n\r\t\xa0é🏠#", "None", ", ", "\U000e0001"],
            k=rng.randrange(5),
        )
    )


def test_parse_specs_matches_python_literal_eval(spark):
    rng = random.Random(1)
    texts = list(EDGE_CASE_SPEC_LISTS)
    for _ in range(1500):
        items = (
            [
                rng.choice([None, "ab", random_text(rng)])
                for _ in range(rng.randrange(4))
            ]
            for _ in range(3)
        )
        text = repr([rng.choice([list, tuple])(pair) for pair in items])
        texts += [text, text[: rng.randrange(len(text))]]
    # Fuzz with random token sequences, nearly all of which are malformed.
    tokens = ["[", "]", "(", ")", ",", " ", "None", "('a', 'b')", "['a']", "[]"]
    fuzzed_texts = (
        "[" + "".join(rng.choices(tokens, k=rng.randrange(6))) + "]"
        for _ in range(3000)
    )
    texts += fuzzed_texts
    texts += [
        "[(('Hook','Ya'))]",
        "[('Hook',('Ya'))]",
        "[( ([((None)), '(\\'a\\')']) ), (())]",
        "[('a' ('b'))]",
    ]
    texts += [
        "[" + "(" * 40 + "('a'),(('b')),'c'" + ")" * 40 + "]",
        "[(('a', 'b')]",
        "[(['a'],)]",
    ]
    assert dict(zip(texts, parse_pairs_with_spark(spark, texts))) == {
        text: parse_pairs_with_python(text) for text in texts
    }


def test_parse_specs_handles_very_long_input(spark):
    spec_lists = [
        [("k", "v")] * 20_000,
        [("k", None)] * 20_000,
        [("k", "a\n'" * 50_000)],
    ]
    assert (
        parse_pairs_with_spark(spark, [repr(pairs) for pairs in spec_lists])
        == spec_lists
    )
    assert (
        parse_pairs_with_spark(spark, [repr(pairs)[:-1] for pairs in spec_lists])
        == [None] * 3
    )


def test_format_specs_round_trips(spark):
    rng = random.Random(2)
    texts = [random_text(rng) for _ in range(200)]
    serialized = evaluate(
        spark, specs.format_specs("array(array(text, NULL), array('k', text))"), texts
    )
    assert parse_pairs_with_spark(spark, serialized) == [
        [(text, None), ("k", text)] for text in texts
    ]


def test_csv_parsing_round_trips_python_csv_output(spark):
    rng = random.Random(3)
    files = [
        [[random_text(rng) for _ in range(rng.randrange(1, 5))] for _ in range(4)]
        for _ in range(500)
    ]
    files.append([['"\n' * 100_000, "x" * 200_000]])
    contents = []
    for records in files:
        csv.writer(buffer := io.StringIO()).writerows(records)
        contents.append(buffer.getvalue())

    records = csv_text.split_csv_records("text")
    assert (
        evaluate(
            spark,
            f"transform({records}, record -> {csv_text.parse_csv_fields('record')})",
            contents,
        )
        == files
    )
    struct_expr = csv_text.fields_to_struct(
        csv_text.parse_csv_fields("record"), "a string, b string, c string, d string"
    )
    padded = [
        [
            (*(field or None for field in record), None, None, None)[:4]
            for record in file
        ]
        for file in files
    ]
    assert (
        evaluate(spark, f"transform({records}, record -> {struct_expr})", contents)
        == padded
    )


def test_page_fields_are_extracted_from_first_main_element_only():
    html = """<script>"<main></main>"</script><aside><p class="harga">side box</p></aside>
        <MAIN id=a><!-- <p class="harga">old</p> --><p class="harga-lama">no</p><p class="x harga">no</p>
        <div lang='id' class='harga'> <div><b>Rp</b></div>\n 5&nbsp;Juta<script>x = "</div>"</script> </div>
        <p class="harga">second</p><li class=fasilitas>Cuci &amp; Jemur</li><li class=fasilitas> </li>
        <![odd]><li class=fasilitas>A<br>C</li><p>unclosed</MAIN><main><p class="alamat">later</p></main>"""
    expected = {
        "harga": "Rp 5\xa0Juta",
        "alamat": None,
        "fasilitas": "Cuci & Jemur,AC",
        "spesifikasi": [],
    }
    assert parse_listing_html(html, PageMarkers()) == expected


def test_spec_value_is_extracted_from_next_sibling_only():
    html = """<main><dl><dt>A</dt> text <!-- c --><script></script><dd>90 m&sup2;</dd><dt>B</dt><dt>A</dt><dd></dd>
        <dt>C</dt><br><dd>no</dd><div><dt>D</dt></div><dd>no</dd>
        <dt></dt><dd><dl><dt>E</dt><dd>1</dd></dl></dd></dl></main>"""
    expected = [
        ["A", "90 m²"],
        ["B", None],
        ["A", None],
        ["C", None],
        ["D", None],
        [None, "E1"],
        ["E", "1"],
    ]
    assert parse_listing_html(html, PageMarkers())["spesifikasi"] == expected


@pytest.mark.parametrize(
    "html",
    [
        None,
        "",
        "<p>none</p></main>",
        "<main><p>cut",
        "<main></main",
        "<main><!-- </main> -->",
    ],
)
def test_parse_listing_html_returns_none_without_closed_main_element(html):
    assert parse_listing_html(html, PageMarkers()) is None


def test_parse_listing_html_ignores_attribute_quoting_and_order():
    for quotes in itertools.product(['"', "'", ""], repeat=3):
        data_attr, href_attr, class_attr = (
            f"{name}={quote}{value}{quote}"
            for (name, value), quote in zip(ATTRIBUTES, quotes)
        )
        for attributes in (f"{href_attr} {class_attr}", f"{class_attr} {href_attr}"):
            html = f"<main {data_attr}><i class='x'/><a {attributes}>Rp 1</a></main>"
            assert parse_listing_html(html, PageMarkers())["harga"] == "Rp 1", html


def test_title_style_and_textarea_content_is_parsed_as_text():
    head = "<title>a <main> b</title><STYLE media=all>/* <main> */</style>"
    body = "<main><svg><title/></svg><p class=harga>Rp <textarea></main><b></textarea> 1</p></main>"
    assert parse_listing_html(head + body, PageMarkers())["harga"] == "Rp </main><b> 1"


@pytest.mark.parametrize(
    "damage",
    ["<b>" * 50_000 + "</i>" * 50_000, '<a x=">" ' * 50_000],
    ids=["strays", "cut off"],
)
def test_malformed_html_is_parsed_in_linear_time(damage):
    start_time = time.process_time()
    assert parse_listing_html(f"<main>{damage}", PageMarkers()) is None
    assert time.process_time() - start_time < 3


def test_page_markers_are_configurable():
    markers = PageMarkers(
        "article",
        {"harga": "price"},
        {"fasilitas": "tag"},
        key_tag="th",
        value_tag="td",
    )
    html = "<article><i class=price>1</i><i class=tag>a</i><i class=tag>b</i><tr><th>k</th><td>v</td></tr></article>"
    assert parse_listing_html(html, markers) == {
        "harga": "1",
        "fasilitas": "a,b",
        "spesifikasi": [["k", "v"]],
    }
