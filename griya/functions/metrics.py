"""Regression metrics as aggregate expressions over the `price` and `prediction` columns."""

ERROR = "(prediction - price)"
RMSE = f"sqrt(avg({ERROR} * {ERROR}))"

# All of these support partial aggregation, so they work in both batch and streaming queries.
REGRESSION_METRICS = {
    "n": "count(*)",
    "mean_error": f"avg({ERROR})",
    "mae": f"avg(abs({ERROR}))",
    "mape": f"100 * avg(abs(try_divide({ERROR}, price)))",
    "rmse": RMSE,
    "r2": f"IF(min(price) < max(price), 1 - try_divide(avg({ERROR} * {ERROR}), var_pop(price)), NULL)",
}
