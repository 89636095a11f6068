from tributary.analytics.clusters import domain_owner_clusters, min_label_components
from tributary.analytics.deactivation import deactivation_labels, predict_account_deactivation
from tributary.analytics.matching import match_feed_b_to_hub
from tributary.analytics.profile import approx_domains_per_group, approx_products_per_account, top_accounts_by_products

__all__ = [
    "approx_domains_per_group", "approx_products_per_account", "deactivation_labels", "domain_owner_clusters",
    "match_feed_b_to_hub", "min_label_components", "predict_account_deactivation", "top_accounts_by_products",
]
