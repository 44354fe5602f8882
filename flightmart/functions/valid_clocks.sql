-- Every valid HHMM clock number, with its minutes since midnight.
SELECT (range // 60 * 100 + range % 60)::INT AS clock, range::INT AS minutes FROM range(1441)
