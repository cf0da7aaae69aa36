"""Reports for tuning rules, budgets, prompts and documentation. All reports pre-aggregate before shuffling."""
