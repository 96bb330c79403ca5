"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour readability over scalability and serve as an independent check on the Spark
code. A ``$name`` placeholder expands to the contents of ``name.sql`` as a subquery.
"""

from importlib.resources import files
from string import Template


def load_sql_statement(name: str) -> str:
    """Return the text of ``<name>.sql`` with all placeholders expanded recursively."""
    template = Template(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        placeholder: f"(\n{load_sql_statement(placeholder)})"
        for placeholder in template.get_identifiers()
    }
    return template.substitute(subqueries)
