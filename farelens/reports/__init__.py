"""Weekly, monthly and supplementary reports built from clean trips and valid records."""
