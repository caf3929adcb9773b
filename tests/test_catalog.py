import inspect
import re

from hearthmart import cli
from hearthmart.catalog import get_named_queries


def test_cli_lists_all_queries(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
