"""Timeline mining: Markov chains, frequent patterns and near-duplicate sessions."""
