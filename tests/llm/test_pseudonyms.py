import datetime
import re
import time

import pytest
from pyspark.sql import functions as F

from paddock.llm import pseudonyms
from paddock.llm.queries import pseudonym_key


def replaced(spark, values, key="key"):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    rows = pseudonyms.pseudonymise(table, key).orderBy("i").collect()
    return [r["text"] for r in rows]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


# The numbers, addresses and credentials below are made up for the tests.
def test_formats_are_kept_and_equal_values_stay_linked(spark):
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (017) 555-7713", "+1 (017) 555.7713", "10.20.30.40",
              "2024-02-29", "29/02/2024", "123-45-6789", "someone.1@mail.example.com", "SomeOne.1@mail.example.com",
              "0123456789abcdef0123456789abcdef01234567"]
    out = replaced(spark, values)
    assert all(a != b for a, b in zip(values, out, strict=True))
    shape = lambda v: re.sub(r"\d", "9", v)
    for i in (0, 1, 2, 3, 5, 6, 7):
        assert shape(out[i]) == shape(values[i])
    digits = lambda v: re.sub(r"\D", "", v)
    assert digits(out[0]) == digits(out[1]) and luhn(out[0]) % 10 == 0
    assert digits(out[2]) == digits(out[3])
    assert all(0 <= int(o) < 256 for o in out[4].split("."))
    assert datetime.date.fromisoformat(out[5]) == datetime.datetime.strptime(out[6], "%d/%m/%Y").date()
    assert out[8] == out[9] and out[8].endswith("@mail.example.com")
    assert re.fullmatch("[0-9a-f]{40}", out[10])
    assert replaced(spark, values, "other")[0] != out[0]


def test_permutations_have_no_collisions(spark):
    days = [str(datetime.date(1900, 1, 1) + datetime.timedelta(d)) for d in range(0, 73049, 37)]
    out = replaced(spark, days)
    assert len(set(out)) == len(days)
    assert all(datetime.date(1900, 1, 1) <= datetime.date.fromisoformat(d) <= datetime.date(2099, 12, 31) for d in out)
    cards = [f"{4000000000000 + i}" for i in range(500)]
    moved = replaced(spark, cards)
    assert len(set(moved)) == 500
    assert [luhn(c) % 10 == 0 for c in cards] == [luhn(c) % 10 == 0 for c in moved]


def test_all_digit_strings_of_one_length_are_permuted(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    out = {r[0] for r in values.select(pseudonyms._permuted_digits(F.col("v"), "k")).collect()}
    assert out == {f"{i:03}" for i in range(1000)}


def test_other_text_is_untouched(spark):
    values = [None, "", "Version 3.0 of 2024", "31.02.2024", "1.2.3.4.5", "a@b", "x\n\ty  z ", "12345", "é" * 5000 + " 10.0.0.1 " + "x" * 9]
    out = replaced(spark, values)
    assert out[:8] == values[:8]
    assert out[8].startswith("é" * 5000 + " ") and out[8].endswith(" " + "x" * 9) and "10.0.0.1" not in out[8]


def test_only_numbers_with_a_right_check_digit_are_accounts(spark):
    others = ["4111 1111 1111 1112", "1700000000000", "order 1234567890123456 sent"]
    assert replaced(spark, others) == others
    alone, dated, after = replaced(spark, ["4111 1111 1111 1111", "4111 1111 1111 1111 12/26", "77 4111 1111 1111 1111"])
    assert alone != "4111 1111 1111 1111" and dated == f"{alone} 12/26" and after == f"77 {alone}"


def test_phone_numbers_of_any_grouping(spark):
    values = ["+15551234567", "+1 555 123 4567", "+33 6 12 34 56 78", "+33612345678", "+44 (0)20 7946 0958", "+49 30/1234567",
              "+33 6 12 34 56 78 2024-05-01"]
    out = replaced(spark, values)
    shape, digits = lambda v: re.sub(r"\d", "9", v), lambda v: re.sub(r"\D", "", v)
    assert all(a != b and shape(a) == shape(b) for a, b in zip(values, out, strict=True))
    assert digits(out[0]) == digits(out[1]) and digits(out[2]) == digits(out[3])
    assert [o[:3] for o in out[2:6]] == ["+33", "+33", "+44", "+49"]
    assert out[6] == f"{out[2]} {replaced(spark, ['2024-05-01'])[0]}"


def test_international_account_numbers(spark):
    values = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034 BANK",
              "DE88370400440532013000"]
    out = replaced(spark, values)
    plain = [o.replace(" ", "").removesuffix("BANK") for o in out]
    rest = lambda v: int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97
    assert all(a != b for a, b in zip(values[:4], out[:4], strict=True)) and out[4] == values[4]
    assert [rest(v) for v in plain[:4]] == [1] * 4 and plain[0] == plain[1]
    assert out[2].startswith("GB") and out[2][5:9] == "WEST" and out[3].endswith(" BANK")


def test_dates_with_short_parts_and_times(spark):
    day, short, padded, timed, year_first = replaced(spark, ["1990-05-01", "1/5/1990", "01/05/1990", "1990-05-01T10:00", "1990-5-1"])
    assert day != "1990-05-01" and timed == f"{day}T10:00"
    year, month, date = day.split("-")
    assert padded == f"{date}/{month}/{year}" and short == f"{int(date)}/{int(month)}/{year}"
    assert year_first == f"{year}-{int(month)}-{int(date)}"


def test_social_security_numbers_stay_valid_and_never_collide(spark):
    never = ["000-12-3456", "666-12-3456", "123-00-4567", "123-45-0000"]
    given = [f"{a:03}-{g:02}-{n:04}" for a in (1, 665, 667, 999) for g in (1, 50, 99) for n in range(1, 9999, 909)]
    out = replaced(spark, never + given)
    assert out[:4] == never and len(set(out[4:])) == len(given)
    assert all(re.fullmatch("(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", v) for v in out[4:])
    assert sum(a == b for a, b in zip(given, out[4:], strict=True)) == 0


def test_long_tables_of_digits_are_left_alone(spark):
    table = "1 0 " * 250_000
    began = time.monotonic()
    assert replaced(spark, [table, table + "4111 1111 1111 1111 5"])[0] == table
    assert time.monotonic() - began < 60


def test_a_missing_key_is_reported(spark):
    with pytest.warns(UserWarning, match="pseudonymKey is not set"):
        pseudonym_key(spark)


def test_empty_table_and_other_columns(spark):
    table = spark.createDataFrame([(1, "10.20.30.40", "10.20.30.40")], "value int, text string, digits string")
    row = pseudonyms.pseudonymise(table, "key").first()
    assert row["digits"] == "10.20.30.40" != row["text"] and row["value"] == 1
    assert pseudonyms.pseudonymise(table.where("false"), "key").collect() == []
