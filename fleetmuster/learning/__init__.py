"""Machine learning models trained on fleet data, for problems that rule-based logic cannot solve."""
