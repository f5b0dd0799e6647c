"""SQL expression builders for vector arithmetic on short arrays of doubles."""


def dot(left: str, right: str) -> str:
    return _array_sum_sql(f"zip_with({left}, {right}, (a, b) -> a * b)")


def squared_distance(left: str, right: str) -> str:
    return _array_sum_sql(f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))")


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"
