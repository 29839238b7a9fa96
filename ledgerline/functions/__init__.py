"""Column expressions shared by the operators: headers, text decoding, days, typed conversion."""
