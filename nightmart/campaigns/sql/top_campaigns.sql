-- uses: campaign_ranking
FROM campaign_ranking WHERE campaign_rank <= 6
