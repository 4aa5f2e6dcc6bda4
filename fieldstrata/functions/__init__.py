"""Column expressions for answers, column names, CSV text and tree node ids."""
