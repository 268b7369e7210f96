"""Row-level column expressions. Arguments are column names or SQL expressions."""
