"""Small models trained on the help desk's own data: index clustering, a text encoder and two ticket classifiers."""
