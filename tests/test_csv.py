"""Reading feed CSV files by header name. The file contents are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from statstar.sources.csv_feed import read_feed_csv

HEADER = "indicator,src_seq,ref_area,sex,time_period,obs_value,lower_bound,upper_bound,data_source,extra\n"


def _write(folder, name, text, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)
    return path


def test_quoted_fields_stay_intact(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a.csv", HEADER + (
        'IND_A: X,1,"AA: Alpha, Region",_T,2004,12.5,,,"Survey ""A"", wave 2",x\n'
        'IND_A: X,2,AA: Alpha,F,2004-06, 3 ,1,5,"line one\nline two",y\n'
        'IND_A: X,3,BB: Bēta,M,2004,,,,  padded  ,z\n'
    ), bom=True)
    rows = {r.src_seq: r for r in read_feed_csv(spark, folder).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].ref_area == "AA: Alpha, Region"
    assert rows[1].data_source == 'Survey "A", wave 2'
    assert rows[2].data_source == "line one\nline two"
    assert rows[2].obs_value == " 3 "
    assert rows[3].ref_area == "BB: Bēta"
    assert rows[3].data_source == "  padded  "
    assert rows[3].obs_value == "" and rows[3].unit_measure == "" and rows[3].obs_status == ""


def test_source_order_without_sequence_column(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    header = "ref_area,indicator,sex,time_period,obs_value,lower_bound,upper_bound\n"
    _write(folder, "part-1.csv", header + "".join(f"AA: A,IND_A: X,_T,{2000 + i},{i},,\n" for i in range(5)))
    _write(folder, "part-2.csv", header + "".join(f"BB: B,IND_A: X,_T,{2010 + i},{10 + i},,\n" for i in range(3)))
    rows = read_feed_csv(spark, folder).orderBy("src_seq").collect()
    assert [r.src_seq for r in rows] == list(range(1, 9))
    assert [r.obs_value for r in rows] == ["0", "1", "2", "3", "4", "10", "11", "12"]


def test_missing_required_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a.csv", "src_seq,ref_area\n1,AA: A\n")
    with pytest.raises(ValueError, match="lack required columns"):
        read_feed_csv(spark, folder)


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a 1.csv", "REF_AREA:Geographic area,INDICATOR:Indicator,SEX:Sex,TIME_PERIOD:Time period,"
           "OBS_VALUE:Observation Value,LOWER_BOUND:Lower Bound,UPPER_BOUND:Upper Bound,DATA_SOURCE:Source\n"
           "AA: A,IND_A: X,_T,2001,5,4,6,Survey\nAA: A,IND_A: X,_T,2002,7\n", bom=True)
    _write(folder, "b.csv", "lower_bound,obs_value,upper_bound,ref_area,indicator,sex,time_period\n1,2,3,BB: B,IND_A: X,F,2003\n")
    rows = read_feed_csv(spark, folder).orderBy("src_seq").collect()
    assert [(r.src_seq, r.ref_area, r.obs_value, r.lower_bound, r.upper_bound, r.data_source) for r in rows] == [
        (1, "AA: A", "5", "4", "6", "Survey"), (2, "AA: A", "7", "", "", ""), (3, "BB: B", "2", "1", "3", "")
    ]


def test_row_longer_than_its_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a.csv", HEADER + "IND_A: X,1,AA: A,_T,2004,1,,,s,x,beyond\n")
    with pytest.raises(Exception, match="more fields than its header"):
        read_feed_csv(spark, folder).collect()
