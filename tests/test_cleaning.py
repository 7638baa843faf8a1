from pyspark.sql import functions as F

from strayline.functions import cleaning as cl


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_breed_name(spark):
    assert one_column(spark, ["[개] 골든 리트리버", "[개]", None], cl.breed_name) == ["골든 리트리버", None, None]


def test_strip_unit(spark):
    assert one_column(spark, ["2020(년생)", "4.5(Kg)", "7", None], cl.strip_unit) == ["2020", "4.5", "7", None]


def test_color_code(spark):
    got = one_column(spark, ["검정/흰색", "황갈색", "블랙탄", "White", None, "얼룩\n흰색"], cl.color_code)
    assert got == ["흰검", "금갈", "갈검", "", "", "흰"]


def test_color_code_ignores_decomposed_hangul(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "흰색")
    assert one_column(spark, [nfd], cl.color_code) == [""]


def test_weight_kg(spark):
    got = one_column(spark, ["4.5(Kg)", "0,5(Kg)", ".5(Kg)", "약3(Kg)", "4.5.4(Kg)", "(Kg)", None, "３.５(Kg)"],
                     cl.weight_kg)
    assert got == [4.5, 0.0, 5.0, 3.0, 4.5, None, None, 3.5]


def test_weight_number_check(spark):
    got = one_column(spark, ["4.5(Kg)", "0,5(Kg)", "5.(Kg)", "5(kg)", "(Kg)", None], cl.has_weight_number)
    assert got == [True, True, False, False, False, False]


def test_birth_year_filter_and_value(spark):
    texts = ["2020(년생)", "20(년생)", "2022(추정)(년생)", "２０２１(년생)", None]
    assert one_column(spark, texts, cl.has_birth_year) == [True, False, False, True, False]
    assert one_column(spark, texts, cl.birth_year) == [2020, 20, None, 2021, None]


def test_age_weeks_examples(spark):
    rows = [(2022, "2개월", 9.0), (2022, "3주 또는 1개월", 4.5), (2022, "2~3개월", 13.5), (2022, "2 개월", 27.0),
            (2019, None, 156.0), (2015, "10월 14일 구조", 2.0), (2023, "없음", -52.0)]
    df = spark.createDataFrame(rows, "year int, text string, want double")
    years = cl.age_years(F.col("year"))
    got = df.select(cl.age_weeks(cl.text_weeks(F.col("text")), years).alias("w"), "want").collect()
    for r in got:
        assert abs(r["w"] - r["want"]) < 1e-9
    dotted = spark.createDataFrame([("1.2.3개월",)], "text string")
    assert abs(dotted.select(cl.text_weeks(F.col("text"))).first()[0] - 5.4) < 1e-9


def test_yes_no(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "r int")
    assert [r[0] for r in df.select(cl.yes_no(F.col("r") == 1)).collect()] == ["Y", "N", None]
