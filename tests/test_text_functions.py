"""Markup, tokens and lemmas. The broken HTML and the nonsense text are made up for the tests."""

import html
import time
from contextlib import suppress
from html.entities import html5

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import pandas_udf

from tagloom import schemas
from tagloom.functions import arrays, lemmas, markup, text
from tagloom.functions.lemmas import Lexicon
from tagloom.operators.documents import join_lemmas, prepare_text
from tagloom.operators.extract import clean_html_columns, map_columns
from tests import brute_force, samples
from tests.comparing import rows_of
from tests.samples import LEXICON, apply

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(fragments):
    """Generate hundreds of strings per example, since each example runs one Spark job."""
    return st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
        ]
    )


def test_html_to_text(spark):
    cases = {
        "<p>a</p><p>b</p>": "ab",
        "<code>&lt;div&gt;</code> &amp;lt;": "<div> &lt;",
        "<script>t='</p>'</script><!-- a > b -->x&amp": "x&",
        "<STYLE type='text/css'>p {}</style >kept<scripts>too</scripts>": "kepttoo",
        "<a title=\"a > b\" alt = 'c>d'>link</a>": "link",
        "a<b, it doesn't work.</p> and isn't": "a and isn't",
        "<!DOCTYPE html><?xml v?>1 < 2 > 0 <3 </ x>": "1 < 2 > 0 <3 </ x>",
        "x<3 <b>y</b> <a href": "x<3 y <a href",
        "<!-- <script> -->a<script><!-- </script>b": "ab",
        "&l<b></b>t;": "<",
        " \r\n\t": " \r\n\t",
        "": "",
        None: None,
    }
    assert dict(zip(cases, apply(spark, markup.html_to_text, list(cases)))) == cases


@few_large_examples
@given(
    text_batch_strategy(
        [
            *"<<>>/!?aé ='\"",
            "<a b=",
            "'>'",
            "<!--",
            "-->",
            "<SCRIPT>",
            "</script>",
            "&lt",
        ]
    )
)
def test_html_to_text_matches_brute_force(spark, values):
    expected = {}
    for value in values:
        with suppress(ValueError):
            expected[value] = html.unescape(brute_force.strip_markup(value))
    assert (
        dict(zip(expected, apply(spark, markup.html_to_text, list(expected))))
        == expected
    )


def test_every_named_entity_is_decoded(spark):
    entities = [f"x&{name}y" for name in html5]
    assert apply(spark, markup.decode_entities, entities) == list(
        map(html.unescape, entities)
    )


def test_numeric_and_unknown_entities(spark):
    entities = [
        "&#233;",
        "&#233x",
        "&#XE9;",
        "&#x1F642;",
        "&#x0000000041;",
        "&#0;",
        "&#x0;",
        "&#128;",
    ]
    entities += [
        "&#129;",
        "&#xD800;",
        "&#x110000;",
        "&#" + "9" * 30,
        "&#x" + "f" * 30,
        "&#xFEFF;",
    ]
    entities += ["&#;", "&#x;", "&zzq;", "&notit;", "&", "&&amp;;", "&#38;lt;", "&#13;"]
    assert apply(spark, markup.decode_entities, entities) == list(
        map(html.unescape, entities)
    )


def test_unclosed_markup_is_processed_in_linear_time(spark):
    unclosed = [
        fragment * (10**6 // len(fragment))
        for fragment in ("<!-- > ", "<script>", '<a b=">" ', "< ")
    ]
    unclosed.append("<style>" + "</style " * 125_000)
    apply(spark, markup.html_to_text, ["<p>warm</p>"])
    start_time = time.monotonic()
    plain_texts = apply(
        spark, markup.html_to_text, [f"<b>x</b>{suffix}" for suffix in unclosed]
    )
    assert plain_texts == [f"x{suffix}" for suffix in unclosed]
    assert time.monotonic() - start_time < 30


def test_lemmatize_handles_full_size_irregular_verb_list(spark):
    pairs = {(f"förm{i}", f"v{i % 7}") for i in range(2400)}
    lexicon = Lexicon(
        verbs=frozenset(lemma for _, lemma in pairs), irregular_verbs=frozenset(pairs)
    )
    forms, expected = map(list, zip(*pairs))
    assert apply(
        spark,
        lambda tokens: lemmas.lemmatize(tokens, lexicon),
        [forms],
        "array<string>",
    ) == [expected]


def test_long_pathological_inputs_are_not_truncated(spark):
    unclosed_tags = "a<b " * 50_000
    many_attributes = "<a " + "x='y' " * 50_000 + ">z"
    assert apply(spark, markup.html_to_text, [unclosed_tags, many_attributes]) == [
        unclosed_tags,
        "z",
    ]
    words = ["é-" * 100_000, "warn" + "s" * 200_000]
    assert apply(spark, lambda t: lemmas.normalize(t, LEXICON), words) == [
        words[:1],
        ["warn"],
    ]


def test_delete_punctuation_does_not_insert_spaces(spark):
    values = ["C# C++ node.js a_b x-y don't \\ «é»", None]
    assert apply(spark, markup.delete_punctuation, values) == [
        "C C nodejs ab x-y dont  «é»",
        None,
    ]


@pytest.mark.parametrize("punctuation, cleaned", [("]^-🙂", "c#x"), ("", "c#]^-🙂x")])
def test_columns_and_punctuation_are_configurable(spark, punctuation, cleaned):
    html_df = samples.table(
        spark, [("<b>c#</b>]^-🙂x", "<i>")], {"a": "string", "b": "string"}
    )
    assert rows_of(clean_html_columns(html_df, ["a"], punctuation)) == [
        (cleaned, "<i>")
    ]


def test_map_columns_accepts_pandas_udf(spark):
    @pandas_udf("string")
    def to_upper(values: pd.Series) -> pd.Series:
        return values.str.upper()

    questions_df = samples.questions(
        spark, samples.question(1, title="a", body="b", tags="c")
    )
    mapped_df = map_columns(questions_df, ["title", "body"], to_upper)
    assert rows_of(mapped_df, "title", "body", "tags") == [("A", "B", "c")]


def test_lower_trim_strips_spaces_only(spark):
    values = [" \tAb\n ", "\xa0İ ΟΔΟΣ ", None]
    assert apply(spark, text.lower_trim, values) == ["\tab\n", "\xa0i̇ οδος", None]


def test_coerce_and_combine(spark):
    assert apply(spark, lambda v: text.coerce_text(v, "nan"), [7, None], "int") == [
        "7",
        "nan",
    ]
    assert apply(spark, lambda v: text.combine_text(v, v), ["a", None]) == ["a a", " "]


def test_tokenize_does_not_split_technical_terms(spark):
    [tokens] = apply(
        spark, text.tokenize, ["don't use (node.js), c#: 1,000 $5 http://a.b ok?"]
    )
    assert (
        " ".join(tokens) == "don ' t use ( node.js ) , c# : 1,000 $ 5 http://a.b ok ?"
    )


@few_large_examples
@given(
    text_batch_strategy(
        [*"aZ1é🙂-.,:?/ $€(|…#\n\xa0\x1c\x85\u3000\u200b\x00", "//", "--"]
    )
)
def test_tokenize_matches_brute_force(spark, values):
    assert apply(spark, text.tokenize, values) == list(
        map(brute_force.tokenize, values)
    )


def test_token_filters(spark):
    def apply_filter(token_filter, tokens):
        return apply(spark, token_filter, [tokens], "array<string>")[0]

    assert apply_filter(
        text.drop_punct_tokens, [".net", "c#", "node.js", "?", "-v"]
    ) == ["c#", "node.js", "-v"]
    assert apply_filter(text.compact_tokens, [" a b\xa0", "", "\t", "c"]) == [
        "a b",
        "c",
    ]
    assert apply_filter(text.keep_terms, ["c", "go", "🙂", "--", "go"]) == [
        "go",
        "--",
        "go",
    ]
    filtered_tokens = apply_filter(
        lambda t: lemmas.remove_stop_words(t, LEXICON.stop_words),
        ["the", "spark", "spark"],
    )
    assert filtered_tokens == ["spark", "spark"]
    assert apply(spark, text.extract_terms, ["c GO\xa0r sql"]) == [["go", "sql"]]


def test_array_filters_handle_special_characters(spark):
    words = ["it's", "a\\", "${env:HOME}", "\n", "", "é🙂", "/* --"]
    word_lists = [words + ["other"]]
    assert apply(
        spark, lambda a: arrays.filter_in(a, words), word_lists, "array<string>"
    ) == [words]
    assert (
        apply(spark, lambda a: arrays.filter_not_in(a, []), word_lists, "array<string>")
        == word_lists
    )


def test_count_items(spark):
    counts = apply(
        spark, arrays.count_items, [list("babcb"), [], None], "array<string>"
    )
    assert counts == [[("a", 1), ("b", 3), ("c", 1)], [], None]


def test_lemmatize(spark):
    cases = {
        "running": "run",
        "tries": "try",
        "parsing": "parse",
        "used": "us",
        "warnings": "warn",
        "arrays": "arrays",
        "saw": "saw",
        "joined": "joined",
        "s": "s",
    }
    [actual] = apply(
        spark, lambda t: lemmas.lemmatize(t, LEXICON), [list(cases)], "array<string>"
    )
    assert dict(zip(cases, actual)) == cases


@few_large_examples
@given(text_batch_strategy(["s", "es", "ies", "ed", "ing", "e", "y", "i", "t", "🙂"]))
def test_both_lemmatizers_match_brute_force(spark, words):
    tokens = sorted(set(filter(None, words)))
    verbs = {
        token[: 1 + i % 4] + ["", "e", "y"][i % 3]
        for i, token in enumerate(tokens[::7])
    }
    irregular_verbs = {(token, token[:n]) for token in tokens[::20] for n in (2, 3)}
    lexicon = Lexicon(
        verbs=frozenset(verbs), irregular_verbs=frozenset(irregular_verbs)
    )
    expected = [brute_force.lemma(token, lexicon) for token in tokens]

    assert apply(
        spark, lambda t: lemmas.lemmatize(t, lexicon), [tokens], "array<string>"
    ) == [expected]
    joined_df = join_lemmas(
        samples.table(spark, list(zip(tokens)), {"token": "string"}),
        samples.table(spark, list(zip(verbs)), schemas.TABLES["verbs"]),
        samples.table(
            spark, list(irregular_verbs) * 2, schemas.TABLES["irregular_verbs"]
        ),
    )
    assert rows_of(joined_df) == list(zip(tokens, expected))


@few_large_examples
@given(
    text_batch_strategy(
        ["I", "Was", "this", "done", "Spark", "warn", "ing", "s", " ", " ", *".-'#é"]
    )
)
def test_normalize_matches_brute_force(spark, values):
    expected = [brute_force.normalize(value, LEXICON) for value in values]
    assert apply(spark, lambda t: lemmas.normalize(t, LEXICON), values) == expected


def test_normalize_with_an_empty_lexicon(spark):
    normalized = apply(
        spark, lambda t: lemmas.normalize(t, Lexicon()), ["I was Trying!", None]
    )
    assert normalized == [["i", "was", "trying"], []]


def test_prepared_text_keeps_the_space_between_title_and_body(spark):
    questions_df = samples.questions(
        spark,
        samples.question(
            1, title=" I was Running tries, done! ", body="<b>Node.js</b> C# null"
        ),
        samples.question(2, title=None, body="nan"),
        samples.question(3, title="", body=None),
    )
    assert rows_of(prepare_text(questions_df, LEXICON), "id", "text", "terms") == [
        (1, "run try nodejs c null", ["run", "try", "nodejs", "null"]),
        (2, " nan", ["nan"]),
        (3, " ", []),
    ]
