"""Row-wise expressions and small numeric helpers. Nothing in this package triggers a Spark job."""
