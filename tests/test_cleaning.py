import pytest
from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.plans import cleaning
from tests.compare import assert_same

CASES = [
    ("describe_table", q.DESCRIBE_TABLE_SQL),
    ("null_profile", q.NULL_PROFILE_SQL),
    ("table_summary", q.TABLE_SUMMARY_SQL),
    ("parse_timestamps", q.PARSE_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_equivalent_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


BRANDS = [
    ('{"name": "Acme"}', "Other", "Acme"),
    ("{'name': 'Acme', 'slug': None}", None, "Acme"),
    ('{"name": "Book", "authors": [{"name": "A"}, {"name": "B"}]}', "Book", "A"),
    ('{"name": "Book", "authors": []}', "Other", "Book"),
    ('{"name": "Book", "authors": [{}]}', "Other", "Other"),
    ('{"name": "  "}', "Other", "Other"),
    ("not json", None, None),
    (None, None, "unknown_brand"),
    ('{"name": "Book"}', None, "Book"),
    ('{"name": "Book", "authors": [3]}', None, "Book"),
    ("{'name': 'O\\'Neil', 'ok': True}", None, "O'Neil"),
    ('{"name": "\\t"}', "", None),
]


BADGES = [
    ('[{"code": "a"}, {"code": "b"}, {"code": "c"}]', ", , ", 3, ["a", "b", "c"]),
    ('[{"code": "a", "name": "X"}, {"name": "Y"}]', "X, Y", 2, ["a"]),
    ('[{"code": "a"}, 3]', ", ", 2, ["a"]),
    (None, "", 0, []),
    ("[{'code': 'a', 'name': None}]", "", 0, ["a"]),
    ('{"code": "a"}', "", 0, []),
]


def test_single_quoted_form_parses_like_json(spark):
    # made-up brand texts, each in JSON and in Python-literal spelling
    pairs = [('{"name": "Acme", "authors": [{"name": "Lê Văn"}], "x": null, "ok": true}',
              "{'name': 'Acme', 'authors': [{'name': 'Lê Văn'}], 'x': None, 'ok': True}"),
             ('{"name": "say \\"hi\\"", "n": false}', "{'name': 'say \"hi\"', 'n': False}")]
    rows = [(i, t) for i, pair in enumerate(pairs) for t in pair]
    df = spark.createDataFrame(rows, "id long, brand string")
    out = cleaning.parse_json_column(df).collect()
    for a, b in zip(out[0::2], out[1::2]):
        assert (a.brand_ok, a.brand_name, list(a.author_names)) == (b.brand_ok, b.brand_name, list(b.author_names))
        assert a.brand_ok
    bad = spark.createDataFrame([(1, "(1, 2)"), (2, "{1, 2}"), (3, '{"name": "trunc'), (4, "  ")], "id long, brand string")
    assert [r.brand_ok for r in cleaning.parse_json_column(bad).collect()] == [False] * 4


def test_coercion_loss_counts_planted_values(spark):
    # made-up payloads with planted non-numeric values
    rows = [("f", 0, '{"price": "12.5", "review_count": "abc", "discount": null}'),
            ("f", 1, '{"price": "x1", "review_count": 3, "original_price": true}'),
            ("f", 2, '{"price": 7}')]
    obs = spark.createDataFrame(rows, "file_name string, position int, details string").withColumn(
        "v", F.try_parse_json("details"))
    lost = {r.field: r.lost for r in cleaning.coercion_loss(obs).collect()}
    assert lost["price"] == 1 and lost["review_count"] == 1 and lost["original_price"] == 1
    assert lost["discount"] == 0
    coerced = cleaning.coerce_numeric(obs).orderBy("position").collect()
    assert [r.price for r in coerced] == [12.5, None, 7.0]


def test_strict_timestamps_name_the_bad_value(spark):
    runs = spark.createDataFrame([("a", "2025-03-01T10:00:00", None), ("b", "2025-03-0", None)],
                                 "file_name string, start_time string, end_time string")
    with pytest.raises(Exception, match="2025-03-0"):
        cleaning.parse_timestamps(runs, strict=True).collect()
    lenient = cleaning.parse_timestamps(runs).orderBy("file_name").collect()
    assert lenient[1].start_time is None and lenient[0].start_time is not None


def test_clean_details_drops_sellerless_rows(spark, sf_dir):
    details = spark.read.parquet(f"{sf_dir}/product_details.parquet")
    products = spark.read.parquet(f"{sf_dir}/products.parquet")
    sellers = spark.read.parquet(f"{sf_dir}/sellers.parquet")
    cleaned = cleaning.clean_details(details, products, sellers)
    assert cleaned.where(F.col("seller_id").isNull()).count() == 0
    kept = details.join(products.select(F.col("id").alias("product_id")), "product_id").where(
        F.col("seller_id").isNotNull()).count()
    assert cleaned.count() == kept
