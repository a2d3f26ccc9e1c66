"""DataFrame -> DataFrame operators: preparing and splitting pairs, profiles, inference, metrics,
diversity and memorisation, MAUVE, training objectives and report bookkeeping."""
