from churnscope.operators.cleaning import clean_subscribers
from churnscope.operators import quality as Q
from helpers import extract


def test_first_record_per_key_wins_and_values_are_typed(spark):
    raw = extract(spark, [
        dict(customerID="A", tenure=3, MonthlyCharges=20.0, TotalCharges=" "),
        dict(customerID="A", tenure=50, TotalCharges="9"),
        dict(customerID="B", tenure=3, MonthlyCharges=20.0, TotalCharges="\t"),
        dict(customerID="C", tenure=3, MonthlyCharges=20.0, TotalCharges="abc", SeniorCitizen=2),
        dict(customerID="D", TotalCharges="1,234.56", MonthlyCharges=float("nan")),
        dict(customerID="E", TotalCharges=" +12.5 "),
        dict(customerID=None),
        dict(customerID="a "),
    ])
    rows = {r["customerID"]: r for r in clean_subscribers(raw).collect()}
    assert set(rows) == {"A", "B", "C", "D", "E", "a "}
    assert rows["A"]["tenure"] == 3
    assert rows["A"]["TotalCharges"] == 60.0 and rows["B"]["TotalCharges"] == 60.0 and rows["C"]["TotalCharges"] == 60.0
    assert rows["C"]["SeniorCitizen"] is None and rows["A"]["SeniorCitizen"] == "No"
    assert rows["D"]["MonthlyCharges"] is None and rows["D"]["TotalCharges"] == 0.0
    assert rows["E"]["TotalCharges"] == 12.5


def test_hot_key_is_deduplicated(spark):
    # One placeholder key holds most rows; the first in file order is kept.
    recs = [dict(customerID="0000-PLHDR", tenure=i % 70) for i in range(500)] + [dict(customerID="Z")]
    out = clean_subscribers(extract(spark, recs).repartition(7)).collect()
    kept = {r["customerID"]: r for r in out}
    assert len(out) == 2 and kept["0000-PLHDR"]["tenure"] == 0


def test_duplicate_checks(spark):
    raw = extract(spark, [dict(customerID="A"), dict(customerID="A"), dict(customerID="A", tenure=5),
                          dict(customerID="B"), dict(customerID=None)])
    dk = Q.duplicate_keys(raw).collect()
    assert [(r["customerID"], r["rows"], r["kept_row_id"], r["surplus"]) for r in dk] == [("A", 3, 1, 2)]
    dr = Q.duplicate_rows(raw).first()
    assert dr["duplicate_rows"] == 1 and dr["status"] == "WARN"


def test_schema_and_validity_and_consistency(spark):
    raw = extract(spark, [
        dict(customerID="A", tenure=-1), dict(customerID="B", MonthlyCharges=0.0),
        dict(customerID="C", TotalCharges="-5", tenure=1), dict(customerID=" "),
        dict(customerID="E", tenure=5, TotalCharges="10", MonthlyCharges=20.0),
        dict(customerID="F", InternetService="No", TechSupport="Yes"),
        dict(customerID="G", InternetService="No", TechSupport=None),
    ])
    schema = {(r["column"], r["status"]) for r in Q.schema_check(spark, raw.drop("gender").withColumn("x", raw.tenure).columns).collect()}
    assert schema == {("gender", "FAIL"), ("x", "WARN")}
    cleaned = clean_subscribers(raw)
    v = {r["rule"]: (r["records_affected"], r["status"]) for r in Q.validity_counts(cleaned).collect()}
    assert v["negative_tenure"] == (1, "FAIL") and v["nonpositive_monthly"] == (1, "WARN")
    assert v["negative_total"] == (1, "FAIL") and v["invalid_key"] == (1, "FAIL")
    assert v["total_below_monthly"] == (1, "WARN")
    c = {r["rule"]: r["records_affected"] for r in Q.consistency_violations(cleaned).collect()}
    assert c["internet_TechSupport"] == 2 and c["phone_multiple_lines"] == 0


def test_iqr_outliers_example(spark):
    vals = [1, 2, 2, 3, 5, 8, 13, 40]
    raw = extract(spark, [dict(customerID=f"K{i}", tenure=v) for i, v in enumerate(vals)])
    out = {r["column"]: r for r in Q.iqr_outliers(clean_subscribers(raw)).collect()}
    t = out["tenure"]
    assert (t["q25"], t["q75"], t["outliers"], t["status"]) == (2.0, 9.25, 1, "WARN")


def test_blank_and_parse_profiles(spark):
    raw = extract(spark, [dict(customerID="A", TotalCharges=" "), dict(customerID="B", TotalCharges="\t"),
                          dict(customerID="C", TotalCharges="abc", tenure=None), dict(customerID="D", gender=" ")])
    blanks = {r["column"]: r["blank_values"] for r in Q.blank_profile(raw).collect()}
    assert blanks == {"TotalCharges": 2, "gender": 1}
    p = Q.total_charges_parse(raw).first()
    assert (p["not_numeric"], p["filled_product"], p["filled_zero"], p["status"]) == (3, 2, 1, "FIXED")


def test_duplicate_rows_by_digest(spark):
    same = dict(customerID="A", MonthlyCharges=0.0)
    raw = extract(spark, [same, dict(same, MonthlyCharges=-0.0), dict(same, MonthlyCharges=float("nan")), dict(same, MonthlyCharges=float("nan")),
                          dict(same, gender=None, Partner="x"), dict(same, gender="x", Partner=None), dict(same, gender="1:", Partner="x")])
    assert Q.duplicate_rows(raw).first()["duplicate_rows"] == 2
    plan = Q.duplicate_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert "sha2" in plan
