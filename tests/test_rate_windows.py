"""Ten-second windows are counted where their seconds lie."""

import pytest

from botsieve.plans import rates


@pytest.mark.parametrize("job, shuffles", [
    (rates.rule_request_rate, 2),
])
def test_windows_need_no_shuffle_of_their_own(spark, sf0001, capsys, job, shuffles):
    job(spark, sf0001).explain()
    assert sum("Exchange" in line for line in capsys.readouterr().out.splitlines()) == shuffles
