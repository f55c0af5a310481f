-- reads: matched_dispute
SELECT dispute_id, src_id, dst_id, deal_time, deal_money,
       if(src_id IS NULL OR dst_id IS NULL OR deal_time IS NULL OR deal_money IS NULL,
          'incomplete', 'unknown') AS reason
FROM disputes ANTI JOIN matched_dispute USING (dispute_id)
