from beatledger.cli import main

main()
