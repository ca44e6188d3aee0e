WITH ${answers}
SELECT response_id, symbol, problem, reason FROM envelopes WHERE problem IS NOT NULL
