from datetime import date

import pytest

from marketlake.sources.csv_files import load_csv, load_csv_table
from tests.support import assert_rows

HEADER = "day,amount,share,checked,code,note\n"


def test_types_are_inferred_or_overridden(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER + '2025-01-02,5,1.5,TRUE,007,"a, ""b"""\n\n,,,,"", é \n',
        encoding="utf-8",
    )
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "b.csv").write_text(
        HEADER + "2025-01-03,6,2,false,010,back\\slash\n"
    )
    df = load_csv(spark, str(tmp_path), {"AMOUNT": "bigint", "code": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "date",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows(
        df,
        [
            (date(2025, 1, 2), 5, 1.5, True, "007", 'a, "b"'),
            (None, None, None, None, None, " é "),
            (date(2025, 1, 3), 6, 2.0, False, "010", "back\\slash"),
        ],
    )


# Deliberately malformed files: too few fields, too many fields, a non-numeric value and a mismatched header.
@pytest.mark.parametrize(
    "content", ["a,b\n1\n", "a,b\n1,2,3\n", "a,b\nx,2\n", "b,a\n1,2\n"]
)
def test_malformed_file_fails_load(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n3,4\n5,6\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        load_csv(spark, str(tmp_path), {"a": "int"}).collect()


def test_rejects_type_override_for_unknown_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="no columns"):
        load_csv(spark, str(tmp_path), {"b": "int"})


@pytest.mark.parametrize(
    "line",
    ["2025-02-30,1.5,true", "2025-02-03,n/a,true", "2025-02-03,1.5,maybe", "   "],
)
def test_invalid_value_fails_load_and_preserves_existing_table(
    warehouse, tmp_path, line
):
    folder = tmp_path / "csv"
    table = warehouse.table("raw", "figures")
    folder.mkdir()
    (folder / "good.csv").write_text("day,share,checked\n2025-01-02,0.5,TRUE\n")
    load_csv_table(str(folder), table)
    (folder / "bad.csv").write_text(f"day,share,checked\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|white space"):
        load_csv_table(str(folder), table)
    assert_rows(table.read(), [(date(2025, 1, 2), 0.5, True)])
