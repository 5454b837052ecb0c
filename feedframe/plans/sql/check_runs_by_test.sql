SELECT * FROM check_runs WHERE test = :test
