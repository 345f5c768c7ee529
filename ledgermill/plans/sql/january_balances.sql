-- The whole balance mart after January is rolled.
-- uses: balance_scenarios
SELECT * EXCLUDE (scenario) FROM balance_scenarios WHERE scenario = 'stored'
