"""DataFrame-in, DataFrame-out operators: parse, convert, validate, de-duplicate,
look up, match against targets, nest and render."""
