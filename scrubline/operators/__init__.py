"""Row-set operators: group modes and imputation, numbering, sampling, sketches."""
